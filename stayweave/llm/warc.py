"""Read and write directories of Zstandard WARC archives on any Spark-supported file system."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayweave.llm import warc_format
from stayweave.llm.exchange import broadcast_if_small, limit_arrow_batch_size, store
from stayweave.llm.task_files import FileBytes, change_extension
from stayweave.llm.words import slice_by_bytes, to_utf8
from stayweave.operators.joins import lookup_join

_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_SPLITS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
# WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;=~"
# Spark's text writer appends a separator to each row. Use an empty skippable frame, which all
# readers ignore, so that a row can hold a whole archive and Spark's committer handles retries.
_EMPTY_FRAME = warc_format.FIRST_SKIPPABLE_MAGIC.to_bytes(8, "little").decode()
_BATCH_BYTES = 4 << 20
_DICTIONARY_BYTES = 64 << 10
_DICTIONARY_SAMPLE_PAGES = 400
_DICTIONARY_PAGE_BYTES = 16 << 10
_MIN_DICTIONARY_PAGES = 20


def read_archives(
    spark: SparkSession,
    path: str,
    part_bytes: int = 64 << 20,
    max_record_bytes: int | None = warc_format.MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives at `path` (a file, directory or glob) into one row per record.

    The output has `archive`, `offset`, `record_type`, `record_id`, `refers_to`, `url`, `date` and
    `payload`. `payload_bytes` and `payload_digest` (prefixed with its algorithm) describe the
    full payload, even for revisit records, which do not store one.

    An invalid frame or record produces a row with only `archive`, `offset` and `error` set, and
    the rest of the archive is still read. The compression dictionary is optional and may itself
    be compressed. Empty files and directories produce no rows.

    `max_record_bytes` guards against decompression bombs: a larger record produces an error row.
    None disables the check, leaving only Spark's 2 GB limit per value.

    Archives of up to `part_bytes` are read directly by Spark. Larger ones, of any size, are divided
    at frame boundaries into splits of about that size, which tasks stream through `task_files`.
    """
    limit_arrow_batch_size(spark)
    files = spark.read.format("binaryFile").load(path)
    small_files = files.where(F.col("length") <= part_bytes).select("path", "content")
    large_files = files.where(F.col("length") > part_bytes).select(
        "path", "_metadata.file_path"
    )
    decode = partial(_decode_archives, max_record_bytes)
    schema = from_arrow_schema(_RECORDS_SCHEMA)
    records = small_files.mapInArrow(decode, schema)
    if large_files.isEmpty():
        return records
    splits = store(
        large_files.mapInArrow(
            partial(_compute_file_splits, part_bytes), from_arrow_schema(_SPLITS_SCHEMA)
        )
    )
    return records.union(splits.repartition(splits.count()).mapInArrow(decode, schema))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    archive_bytes: int = 16 << 20,
    extension: str | None = ".warc.zst",
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new `output_dir`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is
    written as a response and the others as revisit records that refer to it. A new archive is
    started once the current one reaches `archive_bytes`. The compression dictionary is trained
    on a few hundred pages and affects only file size.

    After Spark commits the files, tasks rename them to use `extension` through `task_files`. Pass
    None to keep Spark's file names, which `read_archives` also accepts. This avoids copying each
    file on an object store.

    Null HTML becomes an empty payload, a null URL becomes about:blank, and other URLs are
    percent-encoded where needed. Pages are never truncated. A row with a null ID is written as a
    response that no revisit refers to. Duplicate rows produce duplicate records, extra columns
    are ignored, and empty input produces a directory with no records.
    """
    limit_arrow_batch_size(pages.sparkSession)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", to_utf8("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    originals = store(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    encode = partial(
        _encode_archives, _train_dictionary(payloads, date), date, archive_bytes
    )
    with_originals = lookup_join(
        payloads, broadcast_if_small(originals), "digest", "left"
    )
    archives = with_originals.mapInArrow(encode, "archive binary")
    archives.select(F.col("archive").cast("string")).write.options(
        lineSep=_EMPTY_FRAME, maxRecordsPerFile=1, compression="none"
    ).text(output_dir)
    if extension:
        change_extension(pages.sparkSession, output_dir, ".txt", extension)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page ID from a record ID generated by `write_archives`; null for other IDs."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _serialize_page(page: dict, date: str) -> bytes:
    def format_record_id(page_id: int | None) -> str:
        return f"<urn:page:{'unknown' if page_id is None else page_id}:{page['digest'][:16]}>"

    original_id = page.get("original")
    is_revisit = (
        None not in (original_id, page["page_id"]) and original_id < page["page_id"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": format_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": format_record_id(original_id),
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    body = b"" if is_revisit else page["payload"]
    return warc_format.serialize_record(fields, http_header.encode() + body)


def _train_dictionary(payloads: DataFrame, date: str) -> bytes:
    """Train a compression dictionary on markup and headers; empty if there are too few pages."""
    samples = payloads.withColumn(
        "payload", F.substring("payload", 1, _DICTIONARY_PAGE_BYTES)
    )
    records = [
        _serialize_page(page.asDict(), date)
        for page in samples.take(_DICTIONARY_SAMPLE_PAGES)
    ]
    if len(records) < _MIN_DICTIONARY_PAGES:
        return b""
    return zstandard.train_dictionary(_DICTIONARY_BYTES, records).as_bytes()


def _encode_archives(
    dictionary: bytes, date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    dictionary_frame = warc_format.build_dictionary_frame(dictionary)
    archive = bytearray(dictionary_frame)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["payload"]):
            for page in batch[row_slice].to_pylist():
                archive += compressor.compress(_serialize_page(page, date))
                if len(archive) >= archive_bytes:
                    yield pa.record_batch({"archive": [bytes(archive)]})
                    archive = bytearray(dictionary_frame)
    if len(archive) > len(dictionary_frame):
        yield pa.record_batch({"archive": [bytes(archive)]})


def _compute_file_splits(
    part_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        with closing(FileBytes(file["file_path"])) as archive:
            bounds = [
                *warc_format.find_split_offsets(archive, part_bytes),
                len(archive),
            ]
        splits = [
            file | {"start": start, "end": end} for start, end in pairwise(bounds)
        ]
        yield pa.RecordBatch.from_pylist(splits, _SPLITS_SCHEMA)


def _read_split_records(split: dict, most_bytes: int | None) -> Iterator[tuple]:
    if "content" in split:
        yield from warc_format.read_records(
            split["content"], max_record_bytes=most_bytes
        )
    else:
        with closing(FileBytes(split["file_path"])) as archive:
            yield from warc_format.read_records(
                archive, split["start"], split["end"], most_bytes
            )


def _decode_archives(
    most_bytes: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for offset, record in _read_split_records(split, most_bytes):
            rows.append(
                {"archive": split["path"], "offset": offset, **_record_to_row(record)}
            )
            buffered_bytes += len(split["path"]) + len(rows[-1].get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(record: warc_format.Record | warc_format.InvalidRecordError) -> dict:
    if isinstance(record, warc_format.InvalidRecordError):
        return {"error": str(record)}
    fields, http_fields, payload = record
    row = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload_digest": fields.get("warc-payload-digest"),
    }
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": warc_format.parse_content_length(http_fields)}
    digest = row["payload_digest"] or f"sha256:{hashlib.sha256(payload).hexdigest()}"
    return row | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }
