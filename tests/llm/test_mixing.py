import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from stayweave.llm import queries
from stayweave.llm.mixing import permute_index, plan_mixture, assign_cyclic_weights
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df, make_edge_case_documents, tokenize

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def make_numbered_documents(sizes):
    """Build ten-word documents where each word is unique and encodes its source and document ID."""
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    return [
        (doc_id, " ".join(f"{source}-{doc_id}-{n}" for n in range(10)), source)
        for doc_id, source in enumerate(sources)
    ]


def has_python_operator(df):
    return re.search(
        "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
    )


def spark_xxhash64(*values):
    """Compute Spark's xxhash64 for strings and NumPy integers."""
    state = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else value.tobytes()
        state = xxhash.xxh64_intdigest(data, state)
    return np.uint64(state).view(np.int64)


def reference_permuted_index(index, size, key):
    for step in np.arange(1, 33, dtype=np.int32):
        partner = (int(spark_xxhash64(key, step)) - index) % size
        index = (
            partner
            if spark_xxhash64(key, step, np.int64(max(index, partner))) < 0
            else index
        )
    return index


def reference_targets(sizes, weights):
    """Allocate 150% of all tokens by weight, redistributing any excess over the two-epoch cap."""
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            source: 2 * sizes[source] if source in capped else scale * weights[source]
            for source in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 2 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def reference_blocks(rows, targets, block_size):
    """Return the blocks in slot order, each as a list of (doc_id, token) pairs."""
    seed, queues = np.int32(0), {}
    shuffled = sorted(
        rows,
        key=lambda row: spark_xxhash64(seed, spark_xxhash64(np.int64(row[0]), row[1])),
    )
    for source in sorted(targets):
        tokens = [
            (doc_id, token)
            for doc_id, text, doc_source in shuffled
            if doc_source == source
            for token in tokenize(text)
        ]
        quota, num_full_blocks, queues[source] = (
            math.floor(targets[source] + 0.5),
            len(tokens) // block_size,
            [],
        )
        for epoch in np.arange(2):
            key = spark_xxhash64(seed, source, epoch)
            for i in range(math.ceil(len(tokens) / block_size)):
                block_index = (
                    reference_permuted_index(i, num_full_blocks, key)
                    if i < num_full_blocks
                    else i
                )
                if block := tokens[block_index * block_size :][
                    : min(block_size, quota)
                ]:
                    queues[source].append(block)
                    quota -= len(block)
    block_sources = [source for source, blocks in queues.items() for _ in blocks]
    order = sorted(
        range(len(block_sources)),
        key=lambda n: reference_permuted_index(n, len(block_sources), seed),
    )
    return [queues[block_sources[index]].pop(0) for index in order]


def test_report_and_blocks_match_reference(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    table = pq.read_table(
        input_dir / "documents.parquet", columns=["doc_id", "text", "source"]
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    targets = reference_targets(
        sizes, {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted(sizes))}
    )
    assert 0 < sum(targets[name] == 2 * sizes[name] for name in sizes) < len(sizes)
    tokens_used = Counter(
        doc_id for block in reference_blocks(rows, targets, 1024) for doc_id, _ in block
    )
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sizes[source],
            float(targets[source]),
            tokens_used[doc_id],
            source,
        )
        for doc_id, text, source in rows
    ]
    assert_rows_equal(queries.source_mix(spark, str(input_dir)), expected)

    docs_df = queries.read_table(spark, str(input_dir), "documents")
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    blocks_df = plan_mixture(
        docs_df, weights_df, block_tokens=100, shard_blocks=64
    ).blocks(docs_df)
    actual = [
        tokenize(row.text) for row in blocks_df.orderBy("shard", "slot").collect()
    ]
    assert actual == [
        [token for _, token in block] for block in reference_blocks(rows, targets, 100)
    ]


def test_permutation_is_bijective_and_key_dependent(spark):
    indices_df = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0L, id - 1)) AS index"
    )
    permuted_cols = [
        permute_index(F.col("index"), F.col("size"), F.lit(key)) for key in (1, 2)
    ]
    rows = indices_df.select("size", "index", *permuted_cols).collect()
    assert sorted((row[0], row[2]) for row in rows) == sorted(row[:2] for row in rows)
    assert sum(row[2] in (row[1], row[3]) for row in rows) < len(rows) / 10


def test_weights_repeat_in_code_point_order_with_null_last(spark):
    rows = [(1, "", source) for source in ["a", None, "Z", "é", "src10", "src2", "a"]]
    expected = [("Z", 5), ("a", 2), ("src10", 1), ("src2", 5), ("é", 2), (None, 1)]
    assert_rows_equal(
        assign_cyclic_weights(make_df(spark, rows, DOCUMENT_SCHEMA), (5, 2, 1)),
        expected,
    )


def test_blocks_meet_targets_and_finish_each_epoch_before_repeating(spark):
    docs_df = make_df(
        spark,
        make_numbered_documents({"a": 200, "b": 1000, "c": 2800, "d": 400}),
        DOCUMENT_SCHEMA,
    )
    weights_df = spark.createDataFrame(
        [("a", 5.0), ("b", 2.0), ("c", 1.0), ("x", 9.0)], WEIGHT_SCHEMA
    )
    mixture = plan_mixture(
        docs_df, weights_df, budget=1, block_tokens=16, shard_blocks=50
    )
    # Of 4400 tokens, a is capped at 400. Of the remaining 4000, b's 2667 are capped at 2000.
    targets = {"a": 400.0, "b": 2000.0, "c": 2000.0, "d": 0.0}
    assert_rows_equal(mixture.sources.select("source", "target"), targets.items())

    blocks = mixture.blocks(docs_df).orderBy("shard", "slot").collect()
    assert [50 * row.shard + row.slot for row in blocks] == list(range(len(blocks)))
    assert all(len(row.text.split()) == row.n_tokens for row in blocks)
    assert sum(row.n_tokens != 16 for row in blocks) == 4
    token_counts = Counter(token for row in blocks for token in row.text.split())
    assert Counter((token[0], count) for token, count in token_counts.items()) == {
        ("a", 2): 200,
        ("b", 2): 1000,
        ("c", 1): 2000,
    }
    epochs = [row.epoch for row in blocks if row.source == "b"]
    assert epochs == sorted(epochs)
    c_blocks_per_shard = [
        sum(row.source == "c" for row in blocks if row.shard == n) for n in range(5)
    ]
    assert len(set(c_blocks_per_shard)) > 1 and all(
        10 < count < 35 for count in c_blocks_per_shard
    )
    tokens_used = Counter(int(token.split("-")[1]) for token in token_counts.elements())
    assert_rows_equal(
        mixture.usage().where("taken > 0").select("doc_id", "taken"),
        tokens_used.items(),
    )


def test_mixes_edge_cases_without_udfs_and_independently_of_partitioning(
    spark, settings
):
    rows = [
        (*row, [None, "a"][row[0] == 9005]) for row in make_edge_case_documents()
    ] + [(1, "", "empty")]
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA)
    weights_df = assign_cyclic_weights(docs_df, (1,))
    mixture = plan_mixture(docs_df, weights_df)
    usage = mixture.usage().collect()
    sizes = [(doc_id, len(tokenize(text))) for doc_id, text, _ in rows]
    assert_rows_equal(mixture.usage().select("doc_id", "size"), sizes)
    assert all(row.taken <= 2 * row.size for row in usage)
    assert sum(row.taken for row in usage) == pytest.approx(
        1.5 * sum(n for _, n in sizes), abs=1
    )
    blocks_df = mixture.blocks(docs_df)
    assert sum(len(tokenize(row.text)) for row in blocks_df.collect()) == sum(
        r.taken for r in usage
    )
    assert not has_python_operator(blocks_df) and not has_python_operator(
        mixture.usage()
    )
    assert has_python_operator(
        blocks_df.mapInArrow(lambda batches: batches, blocks_df.schema)
    )

    settings({"spark.sql.shuffle.partitions": 3})
    assert_rows_equal(
        plan_mixture(docs_df.repartition(5), weights_df).blocks(docs_df),
        blocks_df.collect(),
    )


def test_empty_input_returns_empty_mixture(spark):
    docs_df = make_df(spark, [], DOCUMENT_SCHEMA)
    mixture = plan_mixture(docs_df, assign_cyclic_weights(docs_df, (1,)))
    assert_rows_equal(mixture.usage(), [])
    assert_rows_equal(mixture.blocks(docs_df), [])


def test_block_assembly_join_shuffles_text_once(spark, capsys):
    rows = [(None, "a b c", "web"), (None, "a b c", "web"), (1, "d e", "web")]
    docs_df = make_df(spark, rows, "doc_id long, text string, source string")
    mixture = plan_mixture(docs_df, assign_cyclic_weights(docs_df, [1]), budget=1)
    blocks_df = mixture.blocks(docs_df)
    blocks_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(row#") == 2
    assert sorted(blocks_df.first().text.split("\n")) == ["a b c", "a b c", "d e"]
