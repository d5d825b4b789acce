"""Cross-document deduplication of line blocks, using patience diff."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayweave.llm.exchange import limit_arrow_batch_size, store
from stayweave.llm.words import row_key, find_run_starts, hash_spans
from stayweave.operators.joins import lookup_join
from stayweave.operators.ordering import CHUNK, ChunkedOrder
from stayweave.operators.projection import with_columns_once

_BLANKS = " \t\r\x0b\x0c"
_PAIRS_AT_ONCE = 256
# Factor by which the number of candidates per unresolved run grows in each round.
_GROWTH = 16
_HELD = "doc_id long, row_key long, hashes long, chars int"
# One row per line to delete. `filled` is the number of non-blank lines in its document.
_DELETION = pa.schema(
    {
        "row_key": pa.int64(),
        "line": pa.int32(),
        "blank": pa.bool_(),
        "filled": pa.int32(),
    }
)


def remove_shared_blocks(
    documents: DataFrame,
    min_block_chars: int = 50,
    rare_documents: int = 100,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove duplicate blocks from `text` and list the zero-based line numbers in `removed_lines`.

    A line is deleted if alignment with any earlier document, by id, puts it in a block of at least
    `min_block_chars` characters. Lines are compared on the original input, ignoring leading and
    trailing whitespace.

    Two documents with such a block share a minimal run of lines that reaches `min_block_chars`
    characters, which limits the candidate pairs. A document is first aligned with the earliest
    document containing each of its runs, and each of its lines that occurs in at most
    `rare_documents` documents. A run with lines remaining is then checked against the other earlier
    documents containing it, until it is fully deleted or no candidates are left. Candidates that
    differ only in rare lines are checked through a single representative.

    Returns one row per input row, except that `drop_emptied` drops rows that lose all their
    non-blank lines. Null and empty texts are unchanged, and long texts are aligned in full.
    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    are excluded from matching. Other columns pass through, but an existing `removed_lines` is
    overwritten. Empty input gives empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    trimmed_lines = F.transform(
        _split_lines("text"), lambda line: F.btrim(line, F.lit(_BLANKS))
    )
    outlines = store(
        documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select("doc_id", row_key().alias("row_key"), trimmed_lines.alias("lines"))
        .select(
            "doc_id",
            "row_key",
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", F.length).alias("chars"),
        )
        .distinct()
    )
    occurrences_df = _extract_lines_and_runs(outlines, min_block_chars)
    duplicates_df = store(
        occurrences_df.groupBy("hashes")
        .agg(
            F.count("*").alias("holders"),
            F.min(F.struct("doc_id", "row_key")).alias("first"),
        )
        .where("holders > 1")
    )
    pairs = _pair_with_first_occurrences(
        occurrences_df, duplicates_df, min_block_chars, rare_documents
    )
    deletions_df = _align(pairs, outlines, min_block_chars)
    doc_deletions_df = _aggregate_deletions(
        _align_remaining_candidates(
            outlines, duplicates_df, deletions_df, min_block_chars, rare_documents
        )
    )

    keyed_df = documents.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    # The deletions grow with the corpus but compress well, so their stored size must not trigger a
    # broadcast join. A shuffle hash join also avoids sorting the texts.
    joined_df = lookup_join(
        keyed_df, store(doc_deletions_df).hint("shuffle_hash"), "row_key", "left"
    )
    if drop_emptied:
        joined_df = joined_df.where("emptied IS NOT TRUE")
    all_lines = F.when(F.col("lines").isNotNull(), _split_lines("row.text"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("all_lines") - 1), "lines"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("all_lines", i)), "\n"
    )
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(deduped_text)
    removed_lines = F.coalesce("lines", F.array().cast("array<int>"))
    return (
        with_columns_once(joined_df, {"all_lines": all_lines})
        .select(
            F.col("row")
            .withField("text", text)
            .withField("removed_lines", removed_lines)
            .alias("r")
        )
        .select("r.*")
    )


def patience_matches(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the aligned (`old` index, `new` index) pairs, ascending in both.

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence
    of lines that are unique on both sides is matched, and its gaps are aligned in the same way.
    """
    matches, gaps = [], [(0, len(old), 0, len(new))]
    while gaps:
        old_start, old_end, new_start, new_end = gaps.pop()
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_start] == new[new_start]
        ):
            matches.append((old_start, new_start))
            old_start = old_start + 1
            new_start = new_start + 1
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_end - 1] == new[new_end - 1]
        ):
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))
        if old_start == old_end or new_start == new_end:
            continue
        old_unique, new_unique = _unique_line_positions(
            old, old_start, old_end
        ), _unique_line_positions(new, new_start, new_end)
        common = [
            (old_unique[line], pos)
            for line, pos in new_unique.items()
            if line in old_unique
        ]
        anchors = _longest_increasing_subsequence(common)
        for old_pos, new_pos in anchors:
            matches.append((old_pos, new_pos))
            gaps.append((old_start, old_pos, new_start, new_pos))
            old_start, new_start = old_pos + 1, new_pos + 1
        if anchors:
            gaps.append((old_start, old_end, new_start, new_end))
    return sorted(matches)


def find_common_blocks(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[list[int]]:
    """Return the indices in `new` of each block of aligned lines contiguous on both sides."""
    blocks: list[list[int]] = []
    expected = None
    for old_pos, new_pos in patience_matches(old, new):
        if (old_pos, new_pos) != expected:
            blocks.append([])
        blocks[-1].append(new_pos)
        expected = old_pos + 1, new_pos + 1
    return blocks


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _extract_lines_and_runs(outlines: DataFrame, min_chars: int) -> DataFrame:
    """Return each document's distinct non-blank lines and distinct runs."""
    distinct_lines = F.inline(F.array_distinct(F.arrays_zip("hashes", "chars")))
    lines_df = outlines.select("doc_id", "row_key", distinct_lines)
    return lines_df.where(f"chars > 0 AND chars < {min_chars}").union(
        _extract_runs(outlines, min_chars)
    )


def _extract_runs(
    outlines: DataFrame, min_chars: int, deletions_df: DataFrame | None = None
) -> DataFrame:
    """Return each document's distinct runs, excluding those fully covered by `deletions_df`."""
    if deletions_df is not None:
        doc_deletions_df = (
            _aggregate_deletions(deletions_df)
            .select("row_key", "lines")
            .hint("shuffle_hash")
        )
        outlines = lookup_join(outlines, doc_deletions_df, "row_key", "left")
    return outlines.mapInArrow(partial(_find_minimal_runs, min_chars), _HELD)


def _pair_with_first_occurrences(
    occurrences_df: DataFrame,
    duplicates_df: DataFrame,
    min_chars: int,
    rare_documents: int,
) -> DataFrame:
    """Pair each `row_key` with the earliest document (`partner`) containing each line or run."""
    return (
        lookup_join(occurrences_df, duplicates_df, "hashes")
        .where("doc_id > first.doc_id")
        .groupBy("row_key", F.col("first.row_key").alias("partner"))
        .agg(F.min("holders").alias("rarest"), F.sum("chars").alias("chars"))
        .where((F.col("rarest") <= rare_documents) | (F.col("chars") >= min_chars))
        .select("row_key", "partner")
    )


def _align(pairs: DataFrame, outlines: DataFrame, min_chars: int) -> DataFrame:
    """Align each `row_key` with its `partner` and materialize the resulting deletions."""
    partners_df = outlines.select(
        F.col("row_key").alias("partner"), F.col("hashes").alias("earlier")
    )
    deletions_df = lookup_join(
        lookup_join(pairs, partners_df, "partner"), outlines, "row_key"
    ).mapInArrow(
        partial(_find_lines_to_delete, min_chars), from_arrow_schema(_DELETION)
    )
    return store(deletions_df.distinct())


def _aggregate_deletions(deletions_df: DataFrame) -> DataFrame:
    return deletions_df.groupBy("row_key").agg(
        F.array_sort(F.collect_set("line")).alias("lines"),
        F.expr("size(collect_set(IF(blank, NULL, line))) = max(filled) AS emptied"),
    )


def _align_remaining_candidates(
    outlines: DataFrame,
    duplicates_df: DataFrame,
    deletions_df: DataFrame,
    min_chars: int,
    rare_documents: int,
) -> DataFrame:
    """Extend `deletions_df` by aligning with the other documents that contain unresolved runs.

    Few candidates share a rare line with the document, so all of those are aligned. The rest can
    match only frequent lines, so the first document with each line pattern represents its group.
    Representatives are tried in exponentially growing rounds. Most runs are resolved in the first
    round, and only a run that no candidate aligns has to be checked against all of them.
    """
    pending_df = store(
        lookup_join(
            _extract_runs(outlines, min_chars, deletions_df),
            duplicates_df.where("holders > 2"),
            "hashes",
        )
        .where("doc_id > first.doc_id")
        .select("doc_id", "row_key", "hashes")
    )
    if pending_df.isEmpty():
        return deletions_df
    occurrences_df = store(
        lookup_join(
            _extract_runs(outlines, min_chars),
            pending_df.select("hashes").distinct(),
            "hashes",
            "semi",
        )
    )
    relevant_docs_df = store(
        lookup_join(
            outlines, occurrences_df.select("row_key").distinct(), "row_key", "semi"
        )
    )
    patterns_df = _assign_line_patterns(
        relevant_docs_df, duplicates_df.where(F.col("holders") > rare_documents)
    )
    candidates_df = _assign_candidate_rounds(occurrences_df, patterns_df)
    priority_pairs_df = _find_priority_candidates(
        pending_df,
        relevant_docs_df,
        duplicates_df.where(F.col("holders") <= rare_documents),
        patterns_df,
    )
    start, end = 0, _GROWTH
    while not pending_df.isEmpty():
        round_df = candidates_df.where(f"turn >= {start} AND turn < {end}")
        pairs = lookup_join(pending_df, round_df, "hashes").where("doc_id > partner_id")
        pairs = pairs.select("row_key", "partner")
        if not start:
            pairs = pairs.union(priority_pairs_df)
        deletions_df = deletions_df.union(
            _align(pairs.distinct(), relevant_docs_df, min_chars)
        )
        untried_df = candidates_df.where(f"turn >= {end}").select("hashes").distinct()
        if untried_df.isEmpty():
            break
        pending_docs_df = lookup_join(
            relevant_docs_df, pending_df.select("row_key").distinct(), "row_key", "semi"
        )
        remaining_df = lookup_join(
            _extract_runs(pending_docs_df, min_chars, deletions_df),
            untried_df,
            "hashes",
            "semi",
        )
        pending_df = store(
            lookup_join(pending_df, remaining_df, ["row_key", "hashes"], "semi")
        )
        start, end = end, end * _GROWTH
    return deletions_df


def _assign_line_patterns(outlines: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Hash each document's pattern of blank and frequent lines as `kind`, and `rank` within it.

    When aligning with a document that shares none of the other lines, only the positions where they
    interrupt the pattern matter. All documents with the same `kind` therefore give the same result.
    """
    lines_df = outlines.selectExpr(
        "doc_id",
        "row_key",
        "size(hashes) AS size",
        "posexplode(arrays_zip(hashes, chars)) AS (place, line)",
    ).select("doc_id", "row_key", "size", "place", "line.*")
    has_gap_sql = "line.place > IF(n = 0, 0, get(lines, n - 1).place + 1)"
    patterns_df = store(
        lookup_join(
            lines_df.where("chars > 0"), frequent_df.select("hashes"), "hashes", "semi"
        )
        .union(lines_df.where("chars = 0"))
        .groupBy("doc_id", "row_key", "size")
        .agg(F.sort_array(F.collect_list(F.struct("place", "hashes"))).alias("lines"))
        .selectExpr(
            "doc_id",
            "row_key",
            f"xxhash64(transform(lines, (line, n) -> struct(line.hashes, {has_gap_sql})), "
            "element_at(lines, -1).place < size - 1) AS kind",
        )
    )
    id_order = ChunkedOrder(["kind"], ["doc_id", "row_key"])
    return store(id_order.add_position(id_order.cut(patterns_df), "rank").drop(CHUNK))


def _find_priority_candidates(
    pending_df: DataFrame,
    outlines: DataFrame,
    rare_df: DataFrame,
    patterns_df: DataFrame,
) -> DataFrame:
    """Pair each pending document with its pattern's first document and any that share a rare line.

    Documents that share a rare line cannot represent their patterns. If n of them have the same
    pattern, the document is also paired with that pattern's first n + 1 documents, at least one of
    which is a valid representative.
    """
    pending_keys_df = pending_df.select("row_key").distinct()
    lines_df = outlines.selectExpr(
        "doc_id", "row_key", "explode(array_distinct(hashes)) AS hashes"
    )
    lines_df = store(lookup_join(lines_df, rare_df.select("hashes"), "hashes", "semi"))
    rare_pairs_df = store(
        lookup_join(
            lookup_join(lines_df, pending_keys_df, "row_key", "semi"),
            _rename_as_partners(lines_df),
            "hashes",
        )
        .where("doc_id > partner_id")
        .select("doc_id", "row_key", "partner")
        .distinct()
    )
    partner_patterns_df = _rename_as_partners(patterns_df)
    pattern_counts_df = (
        lookup_join(rare_pairs_df, partner_patterns_df, "partner")
        .groupBy("doc_id", "row_key", "kind")
        .count()
    )
    required_ranks_df = pattern_counts_df.withColumn(
        "rank", F.expr("explode(sequence(1L, count + 1))")
    ).drop("count")
    own_pattern_df = lookup_join(
        patterns_df, pending_keys_df, "row_key", "semi"
    ).withColumn("rank", F.lit(1))
    representatives_df = lookup_join(
        required_ranks_df.unionByName(own_pattern_df),
        partner_patterns_df,
        ["kind", "rank"],
    )
    pattern_pairs_df = representatives_df.where("doc_id > partner_id").select(
        *rare_pairs_df.columns
    )
    return rare_pairs_df.union(pattern_pairs_df).drop("doc_id")


def _rename_as_partners(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"doc_id": "partner_id", "row_key": "partner"})


def _assign_candidate_rounds(
    occurrences_df: DataFrame, patterns_df: DataFrame
) -> DataFrame:
    """Assign each of the n pattern representatives containing a run a `turn` in [0, n).

    `turn` is hash-based because ranking a frequent run's candidates would skew onto a single task.
    """
    representatives_df = lookup_join(
        occurrences_df,
        patterns_df.where("rank = 1").select("row_key"),
        "row_key",
        "semi",
    )
    counts_df = representatives_df.groupBy("hashes").agg(F.count("*").alias("holders"))
    return store(
        lookup_join(representatives_df, counts_df, "hashes").selectExpr(
            "hashes",
            "row_key AS partner",
            "doc_id AS partner_id",
            "pmod(xxhash64(row_key), holders) AS turn",
        )
    )


def _find_minimal_runs(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shortest runs that start or end at each line and reach `min_chars`.

    These runs cover any block of at least that size, including its blank lines, without extending
    past it. A long line is a run by itself and keeps its hash. If the batch lists deleted `lines`,
    fully deleted runs are skipped.
    """
    for batch in batches:
        hashes, chars = (
            batch[name].flatten().to_numpy() for name in ("hashes", "chars")
        )
        line_counts = batch["chars"].value_lengths().to_numpy()
        doc_indices = np.repeat(np.arange(len(batch)), line_counts)
        char_offsets = np.concatenate([[0], np.cumsum(chars)])
        short_lines = np.flatnonzero(chars < min_chars)
        long_lines = np.flatnonzero(chars >= min_chars)
        backward_starts = (
            np.searchsorted(
                char_offsets, char_offsets[short_lines + 1] - min_chars, side="right"
            )
            - 1
        )
        forward_ends = np.searchsorted(
            char_offsets, char_offsets[short_lines] + min_chars
        )
        starts = np.concatenate([short_lines, backward_starts, long_lines])
        ends = np.concatenate([forward_ends, short_lines + 1, long_lines + 1])
        valid = np.flatnonzero((starts >= 0) & (ends <= len(chars)))
        valid = valid[doc_indices[starts[valid]] == doc_indices[ends[valid] - 1]]
        if "lines" in batch.column_names:
            deleted_counts = batch["lines"].value_lengths().fill_null(0).to_numpy()
            doc_offsets = np.repeat(
                np.cumsum(line_counts) - line_counts, deleted_counts
            )
            is_retained = np.ones(len(chars), bool)
            is_retained[doc_offsets + batch["lines"].flatten().to_numpy()] = False
            retained_cumsum = np.concatenate([[0], np.cumsum(is_retained)])
            valid = valid[retained_cumsum[ends[valid]] > retained_cumsum[starts[valid]]]
        starts, ends = starts[valid], ends[valid]
        keys = np.where(
            ends - starts == 1, hashes[starts], hash_spans(hashes, starts, ends)
        )
        doc_indices = doc_indices[starts]
        order = np.lexsort((keys, doc_indices))
        order = order[find_run_starts(doc_indices[order], keys[order])]
        yield (
            batch.select(["doc_id", "row_key"])
            .take(doc_indices[order])
            .append_column("hashes", pa.array(keys[order]))
            .append_column("chars", pa.array(np.full(len(order), min_chars, np.int32)))
        )


def _find_lines_to_delete(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAIRS_AT_ONCE):
            deletions = []
            for pair in batch.slice(start, _PAIRS_AT_ONCE).to_pylist():
                key, chars = pair["row_key"], pair["chars"]
                non_blank_count = len(chars) - chars.count(0)
                for block in find_common_blocks(pair["earlier"], pair["hashes"]):
                    if sum(chars[line] for line in block) >= min_chars:
                        deletions += [
                            (key, line, not chars[line], non_blank_count)
                            for line in block
                        ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(deletions, pa.struct(_DELETION))
            )


def _unique_line_positions(
    lines: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(lines[start:end])
    return {lines[pos]: pos for pos in range(start, end) if counts[lines[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence that increases in its first field, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (value, _) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][0])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]
