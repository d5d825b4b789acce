"""Report queries that each run one operator over a full table in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayweave.llm.decontamination import find_contamination
from stayweave.llm.jaccard_join import group_near_duplicates
from stayweave.llm.language_id import train_language_model
from stayweave.llm.line_dedup import remove_shared_blocks
from stayweave.llm.manifest import build_manifest
from stayweave.llm.mixing import plan_mixture, assign_cyclic_weights
from stayweave.llm.simhash import group_near_copies
from stayweave.llm.substring_dedup import remove_repeated_passages
from stayweave.llm.suffix_tree import train_suffix_tree
from stayweave.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from stayweave.llm.vector_search import build_index
from stayweave.llm.vectors import quantize
from stayweave.llm.warc import extract_page_id, read_archives, write_archives
from stayweave.llm.whitening import fit_whitening
from stayweave.llm.words import row_key, split_words
from stayweave.operators.joins import lookup_join
from stayweave.workspace import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `directory`."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold` (false for null)."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree trained on 6/7 of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 7)
    model = train_suffix_tree(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 matches for every 20th embedding, quantized to steps of 1/64."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("embedding"))
    return build_index(vectors).search(vectors.where(F.col("vec_id") % 20 == 0), k=20)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 3/4 of the labels."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    model = train_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    score = model.score("text")
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 2/3 of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(1, 3)
    prediction = train_language_model(documents.where(~held_out)).identify("text")
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the benchmark items in each document and return the one with the highest containment.

    Ties are broken by the smallest item id, with nulls first.
    """
    documents = read_table(spark, sf_dir, "documents")
    contamination = (
        find_contamination(documents, read_table(spark, sf_dir, "benchmark"))
        .groupBy("row_key")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
                "item_id"
            ),
            F.max("containment").alias("containment"),
        )
    )
    doc_keys = documents.select("doc_id", row_key().alias("row_key"))
    return lookup_join(doc_keys, contamination, "row_key", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        "containment",
    )


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed by 13-word substring deduplication and hash the rest."""
    deduped = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), min_words=13
    )
    digest = F.sha2(F.array_join(split_words("text"), " "), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component at Jaccard >= 0.75."""
    documents = read_table(spark, sf_dir, "documents")
    return group_near_duplicates(documents, threshold=0.75, width=5).drop("row_key")


def line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without the line blocks that occur in earlier documents."""
    deduped = remove_shared_blocks(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduped.select("doc_id", F.size("removed_lines").alias("n_removed"), "text")


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    pages = read_table(spark, sf_dir, "pages")
    write_archives(pages, archive_dir, min_revisit_bytes=100, extension=None)
    records = read_archives(spark, archive_dir, max_record_bytes=None)
    record_type = F.when(F.col("error").isNull(), F.col("record_type"))
    return records.select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        record_type.otherwise(F.raise_error("error")).alias("record_type"),
        extract_page_id("refers_to").alias("refers_to"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document word usage for a mixture of 150% of the corpus, capped at two epochs."""
    documents = read_table(spark, sf_dir, "documents")
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return plan_mixture(documents, weights, budget=1.5, max_epochs=2).usage()


def manifest_report(documents: DataFrame, received: DataFrame) -> DataFrame:
    """Return each document's manifest digests and whether its `received` copy verifies."""
    results = build_manifest(documents, arity=3).verify(received)
    proof = F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def whitening_report(vectors: DataFrame) -> DataFrame:
    """Return one row for each of the top 16 whitened components of each integer `embedding`.

    `deviation` is the exact squared distance from the mean times `n` squared, or null if that
    overflows a long.
    """
    model = fit_whitening(vectors, components=16)
    count = F.lit(model.count).cast("long")
    sums = F.lit(model.sums).try_cast("array<long>")
    diffs = F.zip_with(
        "embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(count, x), s)
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    return (
        vectors.select(
            "vec_id",
            deviation.alias("deviation"),
            model.whiten("embedding").alias("all"),
        )
        .select("vec_id", "deviation", F.posexplode("all").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            count.alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(model.explained), "place").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id at Hamming distance <= 4."""
    groups = group_near_copies(
        read_table(spark, sf_dir, "documents"), max_distance=4, width=4
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")
