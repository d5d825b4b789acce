"""Compact serialization for shuffling tables of 64-bit values between tasks.

A message is a single row holding all of a task's records for one shard, so Spark never processes
individual records. Each value takes 1, 2, 3 or 8 bytes in `octets`, with its size class stored as
two bits in `masks`. The message `kind` lets tables with different schemas share a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayweave.llm.words import find_run_starts, slice_by_bytes

MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.int8(),
        "masks": pa.binary(),
        "octets": pa.binary(),
    }
)

# Maximum value for each size class: 1, 2, 3 and 8 bytes.
_MAX_VALUE_BY_SIZE_CLASS = np.array(
    [256**length - 1 for length in (1, 2, 3, 8)], np.uint64
)
_MASKS_PER_CHUNK = 400_000


def send(
    kind: int,
    shards: np.ndarray | int,
    *columns: np.ndarray,
    where: np.ndarray | None = None,
    keyed: bool = False,
) -> pa.RecordBatch:
    """Encode `columns` as one message per shard, optionally filtered by the `where` mask.

    Floats are encoded as their raw bits. Set `keyed` if the first column has runs of equal values,
    to XOR-delta encode it. The decoder must use the same `keyed` setting.
    """
    int_columns = (
        values.view(np.int64) if values.dtype == float else values for values in columns
    )
    shards = np.broadcast_to(shards, len(columns[0]))
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    order = order if where is None else order[where[order]]
    table = np.stack(list(int_columns), axis=1, dtype=np.int64).take(order, 0)
    shards = shards[order]
    shard_starts = find_run_starts(shards)
    if keyed:
        previous_keys = np.roll(table[:, 0], 1)
        previous_keys[shard_starts] = 0
        table[:, 0] ^= previous_keys

    flat_values = table.ravel().view(np.uint64)
    classes = sum(
        (flat_values > max_value).view(np.uint8)
        for max_value in _MAX_VALUE_BY_SIZE_CLASS[:-1]
    )
    classes_by_column = classes.reshape(table.shape).T.astype(
        _mask_dtype(len(columns)), order="C"
    )
    masks = sum(
        column_classes << 2 * i for i, column_classes in enumerate(classes_by_column)
    )
    offsets = _starts(_byte_lengths(classes))
    # Each value is written as eight bytes, and the next value overwrites the unused ones.
    payload = np.empty(offsets[-1] + 8, np.uint8)
    _sliding_uint64_view(payload)[offsets[:-1]] = flat_values
    fields = [
        shards[shard_starts].astype(np.int32),
        np.full(len(shard_starts), kind, np.int8),
        _to_binary_array(masks.view(np.uint8), shard_starts * masks.itemsize),
        _to_binary_array(payload[:-8], offsets[shard_starts * len(columns)]),
    ]
    return pa.record_batch(fields, MESSAGE_SCHEMA)


def decode_messages(
    messages: pa.Table | pa.RecordBatch, kind: int, columns: int, keyed: bool = False
) -> np.ndarray:
    """Decode all messages of the given `kind` into an array of shape (columns, records)."""
    filtered = _filter_by_kind(messages, kind)
    masks = np.frombuffer(b"".join(filtered["masks"].to_pylist()), _mask_dtype(columns))
    payload_view = _sliding_uint64_view(
        b"".join([*filtered["octets"].to_pylist(), bytes(8)])
    )
    classes = [(masks >> 2 * i & 3).astype(np.uint8) for i in range(columns)]
    offsets = _starts(sum(map(_byte_lengths, classes), np.uint16(0)))[:-1]
    table = np.empty((columns, len(masks)), np.int64)
    for column, column_classes in zip(table.view(np.uint64), classes):
        np.bitwise_and(
            payload_view[offsets],
            _MAX_VALUE_BY_SIZE_CLASS.take(column_classes),
            out=column,
        )
        offsets += _byte_lengths(column_classes)
    if keyed:
        record_counts = pc.binary_length(filtered["masks"]).to_numpy() // masks.itemsize
        prefix_xor = np.bitwise_xor.accumulate(np.append(0, table[0]))
        table[0] = prefix_xor[1:] ^ np.repeat(
            prefix_xor[np.cumsum(record_counts) - record_counts], record_counts
        )
    return table


def decode_messages_in_chunks(
    messages: pa.Table, kind: int, columns: int, keyed: bool = False
) -> Iterator[np.ndarray]:
    """Like `decode_messages`, but yield a bounded number of records at a time."""
    filtered = _filter_by_kind(messages, kind)
    return (
        decode_messages(filtered[chunk], kind, columns, keyed)
        for chunk in slice_by_bytes(filtered["masks"], _MASKS_PER_CHUNK)
    )


def _mask_dtype(columns: int) -> np.dtype:
    return np.min_scalar_type(4**columns - 1)


def _byte_lengths(classes: np.ndarray) -> np.ndarray:
    return classes + 1 + 4 * (classes == 3).view(np.uint8)


def _starts(lengths: np.ndarray) -> np.ndarray:
    """Convert `lengths` to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def _sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _filter_by_kind(
    messages: pa.Table | pa.RecordBatch, kind: int
) -> pa.Table | pa.RecordBatch:
    return messages.filter(messages["kind"].to_numpy() == kind)


def _to_binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = np.append(starts, len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)
