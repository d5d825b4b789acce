"""Tests for Merkle manifests. All documents and their corrupted copies are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayweave.llm.manifest import (
    FIELDS,
    MerkleNode,
    build_manifest,
    verify_proof,
    read_manifest,
)
from stayweave.llm.queries import manifest_report
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df, make_edge_case_documents

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's proof: its left and right sibling hashes per level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, (parent, slot) in zip(
            proofs, (divmod(pos, arity) for pos in positions)
        ):
            proof.append((groups[parent][:slot], groups[parent][slot + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, arity=3):
    """Yield each row with its source's subroot, the Merkle root and its inclusion proof."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: () if source is None else (source.encode(),),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    source_groups = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    trees = [
        reference_merkle_tree(list(map(leaf_of, group)), arity)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    for group, (subroot, proofs), subroot_proof in zip(
        source_groups, trees, subroot_proofs
    ):
        for row, proof in zip(group, proofs):
            yield row, subroot, root, proof + subroot_proof


def reference_report(rows, modify_row):
    report = []
    for row, subroot, root, proof in reference_manifest(rows):
        computed_root = leaf_of(modify_row(row))
        for left, right in proof:
            computed_root = digest(*left, computed_root, *right)
        siblings_hash = digest(
            *(node for left, right in proof for node in left + right)
        )
        report.append(
            (
                row[0],
                leaf_of(row),
                subroot,
                root,
                siblings_hash,
                computed_root,
                computed_root == root,
            )
        )
    return report


def corpus():
    """Build rows for sources with sizes near powers of three and names that sort differently in UTF-16."""
    sizes = {None: 1, "": 2, "Z": 3, "a": 4, "é": 9, "～": 10, "😀": 28, "hot": 244}
    sizes |= {f"host{i}": 1 for i in range(20)}
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return [
        (50 - n, name, [None, "", "en"][n % 3], n, f"é\n{n}")
        for n, name in enumerate(sources)
    ]


@given(st.lists(st.text("abc", max_size=90), min_size=1, max_size=5), st.data())
def test_incremental_hash_matches_full_rehash(children, data):
    parent = MerkleNode(children)
    slot = data.draw(st.integers(0, len(children) - 1))
    assert parent.fold(slot, "new") == digest(
        *children[:slot], "new", *children[slot + 1 :]
    )
    assert parent.fold(slot, children[slot]) == parent.digest == digest(*children)


@pytest.mark.parametrize(("arity", "tile_levels"), [(3, 2), (2, 5)])
def test_proofs_match_reference_regardless_of_tile_size(
    spark, settings, arity, tile_levels
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": arity == 3})
    rows = corpus() + [
        (doc_id, "odd", None, None, text) for doc_id, text in make_edge_case_documents()
    ]
    docs_df = make_df(spark, rows + [rows[-3]] * 150, DOCUMENT_SCHEMA)
    result_df = build_manifest(docs_df, FIELDS, arity, tile_levels).verify(docs_df)
    expected = [
        (*row[:2], leaf_of(row), subroot, [len(left) for left, _ in proof])
        + (["".join(left + right) for left, right in proof], root, root, True)
        for row, subroot, root, proof in reference_manifest(
            rows + [rows[-3]] * 150, arity
        )
    ]
    assert_rows_equal(result_df, expected)


def test_modified_rows_produce_different_roots(spark):
    def modify_row(row):
        changed_source = (row[0], "a", *row[2:])
        changed_text = (*row[:4], row[4].replace("\n", ""))
        return [row, changed_source, changed_text, (*row[:4], None)][row[0] % 4]

    rows = corpus()
    docs_df, received_df = (
        make_df(spark, data, DOCUMENT_SCHEMA)
        for data in (rows, list(map(modify_row, rows)))
    )
    assert_rows_equal(
        manifest_report(docs_df, received_df), reference_report(rows, modify_row)
    )


def test_saved_manifest_detects_missing_modified_and_added_rows(spark, tmp_path):
    rows = [(1, "web", "en", 1, text) for text in "ab"] + [(2, "web", "en", 1, "c")]
    build_manifest(make_df(spark, rows, DOCUMENT_SCHEMA)).write(str(tmp_path / "saved"))
    manifest = read_manifest(spark, str(tmp_path / "saved"))
    received_rows = [rows[0], (1, "web", "en", 1, "B"), (3, "web", "en", 1, "c")]
    received_df = make_df(spark, received_rows, DOCUMENT_SCHEMA)
    result_df = manifest.verify(received_df).selectExpr(
        "leaf", "folded_root IS NULL", "verified"
    )
    assert_rows_equal(
        result_df, zip(map(leaf_of, rows), [False, False, True], [True, False, False])
    )
    assert_rows_equal(
        manifest.unlisted(received_df),
        [(row[0], leaf_of(row)) for row in received_rows[1:]],
    )


def test_amended_manifest_matches_full_rebuild(spark, tmp_path):
    rows = corpus() + [(None, "a", None, None, text) for text in ("one", "two")]
    build_manifest(make_df(spark, rows, DOCUMENT_SCHEMA)).write(str(tmp_path / "saved"))
    manifest = read_manifest(spark, str(tmp_path / "saved"))
    upserts = [(49, "hot", "en", 5, "moved"), (None, None, None, None, None)]
    upserts += [(777, "new", "en", 0, "")] * 2 + [
        (-100, "hot", None, 1, "long " * 200_000)
    ]
    deleted_ids = [50, 49, 48, 48, 12345]
    affected_ids = {row[0] for row in upserts}.union(deleted_ids)
    merged_rows = [row for row in rows if row[0] not in affected_ids] + upserts

    conflicting_cols_df = make_df(spark, upserts, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS leaf", "2 AS position"
    )
    amended = manifest.amend(
        conflicting_cols_df,
        make_df(spark, [(doc_id,) for doc_id in deleted_ids], "doc_id int"),
    )
    result_df = amended.verify(make_df(spark, merged_rows, DOCUMENT_SCHEMA))
    expected = [
        (leaf_of(row), subroot, root, True)
        for row, subroot, root, _ in reference_manifest(merged_rows)
    ]
    assert_rows_equal(result_df.select("leaf", "subroot", "root", "verified"), expected)
    empty_df = make_df(spark, [], DOCUMENT_SCHEMA)
    assert manifest.amend(empty_df).root == manifest.root != amended.root
    assert manifest.amend(empty_df, removed=manifest.leaves).root is None


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    row = (None,) * 5
    single_row_df = make_df(spark, [row], DOCUMENT_SCHEMA)
    empty_df = make_df(spark, [], DOCUMENT_SCHEMA)
    leaf = digest("-----")
    assert_rows_equal(
        manifest_report(single_row_df, single_row_df),
        [(None, leaf, leaf, leaf, digest(), leaf, True)],
    )
    empty_manifest = build_manifest(empty_df)
    assert empty_manifest.root is None
    assert_rows_equal(empty_manifest.verify(single_row_df), [])


def test_verifies_inclusion_proofs_using_only_the_root(spark):
    unlisted_row = (999, "web", "en", 1, "never listed")
    row_with_hash = (998, "web", "en", 64, "." * 42 + leaf_of(unlisted_row))
    proofs = {}
    for row, _, root, proof in reference_manifest([*corpus(), row_with_hash]):
        proofs[row] = [len(left) for left, _ in proof], [
            "".join(a + b) for a, b in proof
        ]
    row, (slots, siblings) = corpus()[40], proofs[corpus()[40]]
    preimage_prefix = "3:9983:web2:en2:64106:" + "." * 42
    forged = [
        (*row[:4], "changed", slots, siblings),
        (*row, slots[:-1], siblings),
        (*row, None, None),
        *(
            (*row, [slot, *slots[1:]], siblings)
            for slot in ((slots[0] + 1) % 3, -1, 2**30, None)
        ),
        (
            *unlisted_row,
            [1, *proofs[row_with_hash][0]],
            [preimage_prefix, *proofs[row_with_hash][1]],
        ),
    ]
    assert len(preimage_prefix) == 64 and digest(
        preimage_prefix, leaf_of(unlisted_row)
    ) == leaf_of(row_with_hash)
    rows = [(*record, *proof, True) for record, proof in proofs.items()]
    rows += [(*record, False) for record in forged]
    schema = (
        f"{DOCUMENT_SCHEMA}, slots array<int>, siblings array<string>, listed boolean"
    )
    result_df = make_df(spark, rows, schema).select(
        "listed", verify_proof(root), verify_proof(None)
    )
    assert_rows_equal(result_df, [(record[-1], record[-1], False) for record in rows])
