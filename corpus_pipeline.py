"""Build training blocks from raw documents: filter, deduplicate, decontaminate and mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayweave.llm import stages
from stayweave.llm.exchange import store
from stayweave.llm.queries import read_table

STAGES = [
    ("toxicity", stages.filter_toxic),
    ("line_dedup", stages.cut_shared_lines),
    ("jaccard_join", stages.keep_one_of_each_group),
    ("decontamination", stages.filter_benchmark_leaks),
    ("source_mix", stages.mix_into_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`.

    Each stage is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor only
    reruns tasks of the current stage. Each stage reads the previous stage's output, so lines
    removed by line deduplication do not count towards near-duplicate detection.

    Null and empty texts pass the filters but add nothing to the blocks. Long texts are not
    truncated, and duplicate rows with a non-null id are reduced to one. Extra columns are
    preserved until the mixing stage. Empty input produces no blocks.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
