"""Pipeline stages that turn a raw corpus into training blocks. Each takes (spark, docs, sf_dir).

`docs` has at least the columns `doc_id`, `text` and `source`. `sf_dir` is the directory containing
the `labels` and `benchmark` tables. Every stage except the last preserves its input columns, and
all stages return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.llm.decontamination import drop_contaminated, add_long_line_items
from stayweave.llm.jaccard_join import drop_near_duplicates
from stayweave.llm.line_dedup import remove_shared_blocks
from stayweave.llm.mixing import plan_mixture, assign_cyclic_weights
from stayweave.llm.queries import SOURCE_WEIGHTS, read_table
from stayweave.llm.toxicity import drop_toxic, train_toxicity_model


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labeled documents and drop the documents it predicts are toxic.

    Each row is scored independently on its full text. Null and empty texts are scored as usual.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that occur in earlier documents, and update `n_chars`.

    A document is dropped if all of its words are removed. Rows with nothing removed are unchanged,
    including those with a null id, a null or empty text, or a duplicate id. Long texts are aligned
    in full, using one hash per line.
    """
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped = remove_shared_blocks(
        docs.select("doc_id", "text", passthrough), drop_emptied=True
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_unchanged = F.size("removed_lines") == 0
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return deduped.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity 0.75 on 5-word shingles, keeping each group's first row.

    Rows with a null id or no words are not grouped and are kept. Duplicate rows are reduced to one.
    Long texts are compared in full, and the threshold is inclusive.
    """
    return drop_near_duplicates(docs, threshold=0.75, width=5)


def filter_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 75% of a benchmark item's 5-word shingles.

    Items shorter than five words must match in full. Because line deduplication has already run,
    each long line of an item is also treated as an item. Each row is checked independently on its
    full text, and null or empty texts are kept.
    """
    items = add_long_line_items(read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, items, threshold=0.75, width=5)


def mix_into_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 150% of the corpus's words into shuffled blocks by source weight, capped at two epochs.

    Null is treated as its own source, null and empty texts contribute no words, and duplicate rows
    are counted separately. A long text spans as many blocks as needed.
    """
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return plan_mixture(docs, weights, budget=1.5, max_epochs=2).blocks(docs)
