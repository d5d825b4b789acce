import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayweave.llm import queries, simhash
from stayweave.llm.pigeonring import BucketSearch, SegmentRing
from stayweave.llm.simhash import (
    drop_near_copies,
    fingerprint,
    fingerprint_documents,
    group_fingerprints,
    group_near_copies,
    link_fingerprints,
)
from tests.brute_force import components
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df, make_edge_case_documents, generate_text, tokenize


def plain_fingerprint(text, width=4):
    words = tokenize(text, lower=True)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + width]), seed=42).intdigest()
        for i in starts
    ]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance=4):
    """Return the lowest index in each fingerprint's connected component by comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    edges = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    )
    return [root for _, root, _ in components(range(len(fingerprints)), edges.tolist())]


def signed(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def make_fingerprint_cluster(seed, size, flips, bits=range(64)):
    """Generate distinct fingerprints by flipping bits of a random cluster centre."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    bit_samples = (rng.sample(bits, rng.choice(flips)) for _ in range(size))
    return sorted({centre ^ sum(1 << bit for bit in sample) for sample in bit_samples})


def make_bucket_search(buckets, ring):
    bucket_ids = np.repeat(np.arange(len(buckets)), list(map(len, buckets)))
    chains = np.array([ring.chains(0)] * len(bucket_ids), np.uint64)
    return BucketSearch(bucket_ids, np.array(sum(buckets, []), np.uint64), chains, 4)


@pytest.mark.parametrize(
    ("segments", "equal"), [(5, 1), (9, 2), (9, 3), (9, 4), (9, 5)]
)
@given(flipped=st.sets(st.integers(0, 63), max_size=4))
def test_near_duplicates_share_a_key_that_passes_the_chain_filter(
    segments, equal, flipped
):
    ring = SegmentRing(-1, segments, 4)
    difference = sum(1 << bit for bit in flipped)
    assert any(
        all(
            (difference & chain).bit_count() <= limit
            for limit, chain in enumerate(ring.chains(start))
        )
        for start, mask in ring.keys(equal)
        if not difference & mask
    )


def test_chain_filter_prunes_nearly_all_candidates():
    rng = random.Random(0)
    buckets = [
        [rng.getrandbits(50) << 14 for _ in range(size)] for size in (60, 1, 400)
    ]
    search = make_bucket_search(buckets, SegmentRing(-1, 9, 4))
    assert search.leaders().tolist() == list(range(461))
    assert search.candidates == 60 * 59 // 2 + 400 * 399 // 2 and search.full_checks < 5


def test_dense_bucket_is_connected_without_comparing_all_pairs():
    dense_bucket = make_fingerprint_cluster(0, 5000, flips=[5], bits=range(13, 38))
    search = make_bucket_search([dense_bucket], SegmentRing((1 << 38) - 1, 5, 4))
    assert (
        not search.leaders().any() and search.candidates < len(dense_bucket) ** 2 / 10
    )


@pytest.mark.parametrize("stretch_bytes", [1 << 20, 3])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(
    spark, monkeypatch, stretch_bytes
):
    monkeypatch.setattr(simhash, "_STRETCH_BYTES", stretch_bytes)
    rows = (
        make_edge_case_documents()
        + [(n, generate_text(n, n)) for n in range(9)]
        + [(9, "a B c d " * 9 + "e")]
    )
    actual_df = make_df(spark, rows).select("doc_id", fingerprint("text"))
    fingerprints = signed([plain_fingerprint(text) for _, text in rows])
    assert_rows_equal(actual_df, zip((doc_id for doc_id, _ in rows), fingerprints))
    matches_xxhash = fingerprint(F.lit(" Two\n WÖRDS")) == F.xxhash64(
        F.lit("two wÖrds")
    )
    assert spark.range(1).select(matches_xxhash).first()[0]


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(4, 10**6), (4, 400), (2, 300), (0, 9)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, bucket_limit
):
    fingerprints = make_fingerprint_cluster(
        1, 1500, range(1, 9)
    ) + make_fingerprint_cluster(2, 700, [7], range(0, 40, 2))
    fingerprints += [
        fp
        for seed in range(3, 200)
        for fp in make_fingerprint_cluster(seed, 4, [1, 2, 3])
    ]
    max_bucket_sizes = []
    original_map_groups = simhash.map_whole_groups

    def spy_map_groups(members_df, *args):
        max_bucket_sizes.append(
            members_df.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return original_map_groups(members_df, *args)

    monkeypatch.setattr(simhash, "map_whole_groups", spy_map_groups)
    fingerprints_df = spark.createDataFrame(
        zip(signed(fingerprints)), "fingerprint long"
    ).coalesce(2)
    index_by_fingerprint = {fp: index for index, fp in enumerate(signed(fingerprints))}
    edges = link_fingerprints(fingerprints_df, distance, bucket_limit).collect()
    actual = components(
        range(len(fingerprints)),
        [map(index_by_fingerprint.get, edge) for edge in edges],
    )
    assert [root for _, root, _ in actual] == brute_force_groups(fingerprints, distance)
    assert max(max_bucket_sizes) <= bucket_limit and len(edges) < 10 * len(fingerprints)
    assert (len(max_bucket_sizes) > 1) == (bucket_limit in (300, 400))


def test_groups_match_brute_force_and_dedup_keeps_lowest_id(spark):
    words = generate_text(0, 900).split()
    rows = [(start, " ".join(words[start : start + 600])) for start in range(0, 300, 3)]
    rows += make_edge_case_documents()
    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    )
    roots = brute_force_groups([plain_fingerprint(text) for _, text in rows_with_id])
    expected = [
        (row[0], rows_with_id[root][0]) for row, root in zip(rows_with_id, roots)
    ]
    assert (9003, 9001) in expected and len(set(roots)) < 40

    docs_df = make_df(spark, rows)
    null_id_rows = [row for row in rows if row[0] is None]
    actual_df = group_near_copies(docs_df).select("doc_id", "component_id")
    assert_rows_equal(actual_df, expected + [(None, None)] * len(null_id_rows))
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [rows_with_id[i] for i in set(roots)] + null_id_rows,
    )


def test_incremental_grouping_needs_only_saved_fingerprints(spark, tmp_path):
    words = generate_text(0, 900).split()
    rows = [(start, " ".join(words[start : start + 600])) for start in range(0, 300, 3)]
    old_rows = rows[::20]
    new_rows = [row for row in rows if row not in rows[::20]]
    group_near_copies(make_df(spark, old_rows)).write.parquet(str(tmp_path / "old"))
    fingerprint_documents(make_df(spark, new_rows)).write.parquet(str(tmp_path / "new"))
    saved_df, new_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("old", "new")
    )
    actual_df = group_fingerprints(
        saved_df.unionByName(new_df, allowMissingColumns=True)
    )
    roots = brute_force_groups([plain_fingerprint(text) for _, text in rows])
    assert len(set(roots[::20])) < saved_df.select("component_id").distinct().count()
    expected = [(row[0], rows[root][0]) for row, root in zip(rows, roots)]
    assert_rows_equal(actual_df.select("doc_id", "component_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_near_copies(make_df(spark, [])), [])


def test_report_matches_brute_force(spark, data_dir):
    folder = data_dir / "sf0.001"
    table = pq.read_table(folder / "documents.parquet").sort_by("doc_id").to_pydict()
    ids = table["doc_id"]
    fingerprints = list(map(plain_fingerprint, table["text"]))
    expected = zip(
        ids,
        (f"{fp:016x}" for fp in fingerprints),
        (ids[i] for i in brute_force_groups(fingerprints)),
    )
    assert_rows_equal(queries.near_copy_groups(spark, str(folder)), expected)
