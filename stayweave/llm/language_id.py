"""Language identification by Ziv-Merhav cross-parsing entropy.

A text is split greedily into the longest phrases that occur in a language's reference text, which a
suffix automaton recognises in one step per byte. The predicted language has the lowest phrase
count, weighted by the number of bits needed to encode an offset into that language's reference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayweave.llm.exchange import limit_arrow_batch_size, store
from stayweave.llm.words import LETTERS_ONLY, slice_by_bytes, to_utf8

UNDETERMINED = "und"

_EXCERPT_CHARS = 256
# Bytes per chunk. Parsing is vectorized across chunks, and phrases can span chunk boundaries.
_CHUNK_LENGTH = 256
_WARMUP_LENGTH = 64
# UTF-8 never uses this byte.
_PADDING = b"\xff"
_PADDING_SYMBOL, _FOREIGN_SYMBOL = 0, 1


@dataclass(frozen=True)
class LanguageModel:
    """Holds the reference length, alphabet and automaton for each of the `languages`."""

    languages: list[str]
    automata: Broadcast

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely `lang` of the whole text and its `score` from 0 to 1.

        A text that is null or has no letters gets `und` with score 0, as does every text if the
        model has no languages. Ties go to the language that sorts first.
        """
        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        languages = self.languages
        automata = self.automata

        @F.arrow_udf("lang string, score double")
        def cross_parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            offset_bits = np.log2([length + 1 for length, _, _ in automata.value])
            for texts in batches:
                counts = [
                    count_phrases(texts[part], automata.value)
                    for part in slice_by_bytes(texts)
                ]
                costs = np.concatenate(counts) * (offset_bits / offset_bits.mean())
                score = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
                best_lang = pa.array(languages).take(costs.argmin(axis=1))
                yield pa.StructArray.from_arrays(
                    [best_lang, pa.array(score)], ["lang", "score"]
                )

        has_letter = F.rlike(text, F.lit(r"\p{L}"))
        return F.when(has_letter, cross_parse(to_utf8(F.lower(text)))).otherwise(
            unknown
        )


def train_language_model(
    documents: DataFrame, language_bytes: int = 48 << 10, total_bytes: int = 256 << 10
) -> LanguageModel:
    """Build a suffix automaton for each `lang` of `documents`, from its `text`.

    Each reference is a deterministic random sample of excerpts from anywhere in the language's
    texts. It is capped at `language_bytes` and at an equal share of `total_bytes`, which bounds the
    broadcast size: about 300 bytes of automaton per reference byte. Case, digits and ASCII
    punctuation are ignored.

    Rows with a null `lang` or no letters are ignored, as are other columns, and excerpts are
    deduplicated. If there are no usable rows, the model has no languages.
    """
    limit_arrow_batch_size(documents.sparkSession)
    labelled_df = documents.select(F.col("lang").cast("string"), "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled_df = labelled_df.withColumn(
        "lot", F.pmod(F.xxhash64("text"), F.lit(1 << 53)) / (1 << 53)
    )
    lang_stats_df = store(
        labelled_df.groupBy("lang").agg(
            F.count("*").alias("count"), F.min("lot").alias("least")
        )
    )
    num_languages = max(lang_stats_df.count(), 1)
    if total_bytes // num_languages < _EXCERPT_CHARS:
        raise ValueError(f"total_bytes is too small for {num_languages} languages")
    byte_budget = min(language_bytes, total_bytes // num_languages)
    parser_rows = (
        _sample_references(labelled_df, lang_stats_df, byte_budget)
        .mapInArrow(
            _compile_parsers, "lang string, length int, alphabet binary, moves binary"
        )
        .collect()
    )
    parser_rows.sort(key=lambda row: row.lang)
    automata = [
        (row.length, row.alphabet, np.frombuffer(row.moves, np.int32))
        for row in parser_rows
    ]
    return LanguageModel(
        [row.lang for row in parser_rows],
        documents.sparkSession.sparkContext.broadcast(automata),
    )


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the transitions of the minimal automaton that accepts the suffixes of `reference`."""
    transitions: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
    return transitions


def compile_parser(reference: bytes) -> tuple[int, bytes, np.ndarray]:
    """Return the length of `reference`, its byte-to-symbol mapping and its transition table.

    The table has a row per state and a column per symbol, and holds the offset of the next row.
    The first rows, one per symbol, represent a new phrase starting with that symbol, so each
    transition into them counts as a phrase. The next row is the start state; padding resets to it.
    """
    used_bytes = sorted(set(reference) - set(_PADDING))
    alphabet = np.full(256, _FOREIGN_SYMBOL, np.uint8)
    alphabet[used_bytes], alphabet[ord(_PADDING)] = (
        np.arange(len(used_bytes)) + 2,
        _PADDING_SYMBOL,
    )
    transitions = build_suffix_automaton(reference.translate(alphabet.tobytes()))
    width = len(used_bytes) + 2
    table = np.tile(np.arange(width, dtype=np.int32), (width + len(transitions), 1))
    for state, targets in enumerate(transitions[1:], width + 1):
        for symbol, target in targets.items():
            table[state, symbol] = width + target
    table[:, _PADDING_SYMBOL] = width
    for symbol, target in transitions[0].items():
        table[symbol] = table[width + target]
    return len(reference), alphabet.tobytes(), (table * width).ravel()


def count_phrases(
    texts: pa.Array, parsers: list[tuple[int, bytes, np.ndarray]]
) -> np.ndarray:
    """Return greedy phrase counts, with a row per text and a column per reference.

    Parses that start at different offsets converge quickly, so a short warm-up predicts each
    chunk's entry state. The few mispredicted chunks are parsed again from the correct state.
    """
    cleaned = list(map(_clean, texts.to_pylist()))
    chunk_counts = np.array([len(text) // _CHUNK_LENGTH + 1 for text in cleaned])
    padded = b"".join(
        text.ljust(n * _CHUNK_LENGTH, _PADDING)
        for text, n in zip(cleaned, chunk_counts)
    )
    transposed = np.frombuffer(padded, np.uint8).reshape(-1, _CHUNK_LENGTH).T.tobytes()
    counts = []
    for _, alphabet, table in parsers:
        start_state = max(max(alphabet) + 1, 2) ** 2
        chunks = np.frombuffer(transposed.translate(alphabet), np.uint8).reshape(
            _CHUNK_LENGTH, -1
        )
        warmup_states, _ = _parse_vectorized(
            table,
            start_state,
            np.full(chunks.shape[1], start_state),
            chunks[-_WARMUP_LENGTH:],
        )
        entry_states = np.roll(warmup_states, 1)
        exit_states, phrase_counts = _parse_vectorized(
            table, start_state, entry_states, chunks
        )
        for i in np.flatnonzero(entry_states[1:] != exit_states[:-1]) + 1:
            while i < len(exit_states) and entry_states[i] != exit_states[i - 1]:
                entry_states[i], symbols = exit_states[i - 1], chunks[:, i].tobytes()
                exit_states[i], phrase_counts[i] = _parse_sequential(
                    table, start_state, entry_states[i], symbols
                )
                i += 1
        counts.append(
            np.add.reduceat(phrase_counts, np.cumsum(chunk_counts) - chunk_counts)
        )
    return np.stack(counts, axis=1)


def _parse_vectorized(
    table: np.ndarray, start_state: int, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final state and the number of phrases started for each column of `chunks`."""
    phrase_counts = np.zeros(len(states), np.int32)
    for symbols in chunks:
        states = table.take(states + symbols)
        phrase_counts += states < start_state
    return states, phrase_counts


def _parse_sequential(
    table: np.ndarray, start_state: int, state: int, symbols: bytes
) -> tuple[int, int]:
    transitions = memoryview(table)
    state = int(state)
    phrase_count = 0
    for symbol in symbols:
        state = transitions[state + symbol]
        phrase_count += state < start_state
    return state, phrase_count


def _clean(text: bytes) -> bytes:
    return b" ".join([b"", *text.translate(LETTERS_ONLY).split(), b""])


def _sample_references(
    labelled_df: DataFrame, lang_stats_df: DataFrame, byte_budget: int
) -> DataFrame:
    """Sample each language's `excerpts` in pseudorandom order, truncated to `byte_budget`.

    Samples about twice as many documents as the number of excerpts needed. The document with the
    lowest sampling key (`lot`) is always included, so a language whose documents are all duplicates
    is not dropped.
    """
    sample_size = 2 * (byte_budget // _EXCERPT_CHARS + 1)
    thresholds_df = lang_stats_df.select(
        "lang", F.greatest("least", sample_size / F.col("count")).alias("limit")
    )
    excerpts = F.regexp_extract_all(
        F.lower("text"), F.lit(f"(?s).{{1,{_EXCERPT_CHARS}}}"), 0
    )
    lang_window = Window.partitionBy("lang").orderBy("turn")
    return (
        labelled_df.join(F.broadcast(thresholds_df), "lang")
        .where("lot <= limit")
        .select("lang", F.explode(excerpts).alias("excerpt"))
        .distinct()
        .select(
            "lang",
            F.xxhash64("excerpt").alias("turn"),
            to_utf8("excerpt").alias("excerpt"),
        )
        .withColumn(
            "room",
            byte_budget
            - F.sum(F.length("excerpt")).over(lang_window)
            + F.length("excerpt"),
        )
        .where("room > 0")
        .selectExpr("lang", "struct(turn, substring(excerpt, 1, room) AS text) AS part")
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list("part"))["text"].alias("excerpts"))
    )


def _compile_parsers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            length, alphabet, table = compile_parser(_clean(b" ".join(row["excerpts"])))
            yield pa.record_batch(
                [
                    [row["lang"]],
                    pa.array([length], pa.int32()),
                    [alphabet],
                    [table.tobytes()],
                ],
                ["lang", "length", "alphabet", "moves"],
            )
