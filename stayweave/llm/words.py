"""Vectorized tokenization and 64-bit hashing of words and n-grams over blocks of texts."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time. The working arrays need about 20 times as much memory.
BLOCK_BYTES = 3 << 20

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64)).view(
    np.int64
)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


PRESERVE_CASE = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
NO_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation, fold_case=True
)
LETTERS_ONLY = _build_translation_table(
    string.whitespace + string.punctuation + string.digits, fold_case=True
)


def to_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Hash `doc_id` and `text` into a key that distinguishes rows sharing a `doc_id`."""
    return F.xxhash64("doc_id", "text")


def slice_by_bytes(texts: pa.Array, target_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of `texts` of about `target_bytes` each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = find_run_starts((np.cumsum(lengths) - lengths) // target_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches with a binary `text` column into blocks small enough to tokenize in memory."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> np.uint64(30))
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return mix64(hash_pairs(first, second))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine hashes like `chain` but skip the finalizer, for keys that are only compared."""
    return first * _HASH_MULTIPLIER + second


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `hashes[start:end]` in constant time per span. Spans must not be empty."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base))
        for base in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )
    prefix_sums = np.concatenate([[0], np.cumsum(hashes * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any of the equal-length `columns` starts a run of a new value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class TokenizedTexts:
    """The words of multiple texts, stored as one flat sequence.

    Text `i` spans the word indices `bounds[i]:bounds[i + 1]` and starts at byte offset
    `text_starts[i]` in `data`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        raw_texts: Sequence[bytes] = texts.to_pylist()
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        self.data = b" ".join([b"", *raw_texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[::2].copy()
        self.lengths = word_boundaries[1::2] - self.starts
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in raw_texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        lengths = self.lengths
        hashes = self._octets(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_chunks = (lengths[long_words] - 1) // 8
            offsets = 8 + 8 * positions_within_runs(extra_chunks)
            word_indices = np.repeat(long_words, extra_chunks)
            chunk_hashes = self._octets(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            )
            hashes[long_words] += np.add.reduceat(
                chunk_hashes, np.cumsum(extra_chunks) - extra_chunks
            )
        return hashes

    def pieces(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of subword pieces of up to `size` bytes and the piece count per text.

        A word's first piece includes its leading space. `size` must be at most 8.
        """
        pieces_per_word = self.lengths // size + 1
        offsets = size * positions_within_runs(pieces_per_word)
        piece_lengths = np.minimum(
            np.repeat(self.lengths + 1, pieces_per_word) - offsets, size
        )
        hashes = self._octets(
            np.repeat(self.starts - 1, pieces_per_word) + offsets, piece_lengths
        )
        return hashes, np.diff(
            np.concatenate([[0], np.cumsum(pieces_per_word)])[self.bounds]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and position of every `width`-word n-gram in each text."""
        hashes = self.hashes()
        num_windows = max(len(hashes) - width + 1, 0)
        window_hashes = hashes[:num_windows].copy()
        for shift in range(1, width):
            window_hashes *= _HASH_MULTIPLIER
            window_hashes += hashes[shift : shift + num_windows]
        windows_per_text = np.maximum(self.counts - width + 1, 0)
        text_indices = np.repeat(np.arange(len(windows_per_text)), windows_per_text)
        positions = positions_within_runs(windows_per_text)
        return (
            mix64(window_hashes[self.bounds[text_indices] + positions]),
            text_indices,
            positions,
        )

    def shingle_sets(
        self, width: int, shorter_widths: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles, concatenated, and the count per text.

        A text with fewer than `width` words yields one shingle covering all its words. Each set
        also includes all n-grams of the sizes in `shorter_widths`, hashed to match the shingle
        of a text consisting of only that n-gram.
        """
        shingles, text_indices, _ = self.windows(width)
        short_lengths = self.counts[(self.counts > 0) & (self.counts < width)]
        if lengths := {*short_lengths.tolist(), *shorter_widths}:
            hashes = self.hashes()
            shingle_groups = [(shingles, text_indices)]
            for length in lengths:
                ngram_counts = np.maximum(self.counts - length + 1, 0)
                include_mask = (ngram_counts == 1) | (length in shorter_widths)
                shingle_groups.append(
                    self._short_runs(hashes, length, ngram_counts * include_mask)
                )
            shingles, text_indices = map(np.concatenate, zip(*shingle_groups))
            order = np.argsort(text_indices, kind="stable")
            shingles = shingles[order]
            text_indices = text_indices[order]
        for text_shingles in np.split(shingles, find_run_starts(text_indices)[1:]):
            text_shingles.sort()
        unique_indices = find_run_starts(shingles, text_indices)
        return shingles[unique_indices], np.bincount(
            text_indices[unique_indices], minlength=len(self.counts)
        )

    def _short_runs(
        self, hashes: np.ndarray, length: int, ngram_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and text indices for each text's first `ngram_counts` `length`-grams."""
        text_indices = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        starts = self.bounds[text_indices] + positions_within_runs(ngram_counts)
        ngram_hashes = np.zeros_like(text_indices)
        for shift in range(length):
            ngram_hashes = chain(ngram_hashes, hashes[starts + shift])
        return ngram_hashes, text_indices

    def _octets(self, starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        """Hash up to 8 bytes at each start offset, along with the word's remaining byte count."""
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        chunks = int64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(chunks + remaining_bytes * _HASH_MULTIPLIER)
