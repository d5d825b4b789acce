"""WARC read and write tests using synthetic pages and deliberately corrupted archives."""

import base64
import hashlib
import io
import random
import tracemalloc
from contextlib import closing

import pytest
import zstandard

from stayweave.llm import queries, queries_sql
from stayweave.llm.task_files import FileBytes
from stayweave.llm.warc import extract_page_id, read_archives, write_archives
from stayweave.llm.warc_format import (
    InvalidRecordError,
    build_dictionary_frame,
    parse_record,
    read_records,
    serialize_record,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import assert_equals_sql, make_df, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-01T00:00Z",
}


def compress_records(*payloads, **options):
    compressor = zstandard.ZstdCompressor(write_checksum=True, **options)
    return [
        compressor.compress(serialize_record(WARC_HEADERS, payload))
        for payload in payloads
    ]


def read_payloads(archive):
    return [getattr(record, "payload", None) for _, record in read_records(archive)]


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    at_limit, below_limit = "é" * 50, "x" * 99
    rows = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id, 200))
        for page_id in range(40)
    ]
    rows += [
        (50, "u", at_limit),
        (49, "u", at_limit),
        (None, "u", at_limit),
        (-7, "u", below_limit),
    ]
    rows += [
        (52, "u", below_limit),
        (53, None, None),
        (54, "a b\r\nWARC-Type: x", ""),
        rows[0],
    ]
    rows += [
        (55, "u", generate_text(55, 200_000)),
        (56, "u", "\r\n\r\nWARC/1.1\r\n\x00"),
    ]
    folder = tmp_path / "archives 100%"
    write_archives(make_df(spark, rows, PAGE_SCHEMA), str(folder), archive_bytes=20_000)

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 49, None) if page_id == 50 else ("response", None, payload)
        )
        return (
            page_id,
            len(payload),
            f"sha256:{hashlib.sha256(payload).hexdigest()}",
            *record_fields,
            None,
        )

    records_df = read_archives(spark, str(folder))
    actual_df = records_df.select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("original"),
        "payload",
        "error",
    )
    assert_rows_equal(
        actual_df, [build_expected_row(page_id, html) for page_id, _, html in rows]
    )
    assert {"about:blank", "a%20b%0D%0AWARC-Type:%20x"} < {
        row.url for row in records_df.collect()
    }

    archives = [path.read_bytes() for path in folder.glob("*.warc.zst")]
    assert len(archives) > 3 and all(
        data.startswith(b"\x5d\x2a\x4d\x18") for data in archives
    )
    dict_size = int.from_bytes(archives[0][4:8], "little")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archives[0][8 : 8 + dict_size])
    )
    stream = decompressor.stream_reader(
        io.BytesIO(archives[0]), read_across_frames=True
    )
    assert stream.read().startswith(b"WARC/1.1\r\n")


@pytest.mark.parametrize("html", [[], [None], [""] * 50])
def test_few_or_empty_pages_round_trip(spark, tmp_path, html):
    rows = [(page_id, None, text) for page_id, text in enumerate(html)]
    write_archives(make_df(spark, rows, PAGE_SCHEMA), str(tmp_path / "out"))
    actual_df = read_archives(spark, str(tmp_path / "out")).select("payload", "error")
    assert_rows_equal(actual_df, [(b"", None)] * len(html))


def test_reads_compressed_dictionary_and_frames_without_content_size():
    samples = [
        serialize_record(WARC_HEADERS, generate_text(seed, 50, 30).encode())
        for seed in range(200)
    ]
    zstd_dict = zstandard.train_dictionary(2000, samples)
    payloads = [b"one", b"\0" * 400_000]
    body = b"".join(
        compress_records(*payloads, dict_data=zstd_dict, write_content_size=False)
    )
    assert (
        read_payloads(
            build_dictionary_frame(zstandard.compress(zstd_dict.as_bytes())) + body
        )
        == payloads
    )
    assert read_payloads(body) == [None, None]


def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path):
    first, second, third = compress_records(b"one", b"two", b"three")
    corrupted = second[:-6] + bytes([second[-6] ^ 1]) + second[-5:]
    assert read_payloads(first + corrupted + third) == [b"one", None, b"three"]
    assert read_payloads(first + b"not a frame" + third) == [b"one", None, b"three"]
    assert read_payloads(first + second[:-9]) == [b"one", None]
    assert read_payloads(build_dictionary_frame(b"cut off")[:-1]) == [None]
    (tmp_path / "damaged.warc.zst").write_bytes(first + corrupted + third)
    actual_df = read_archives(spark, str(tmp_path)).selectExpr(
        "offset", "error IS NULL"
    )
    assert_rows_equal(
        actual_df, [(0, True), (len(first), False), (len(first + second), True)]
    )


def test_split_read_matches_unsplit_read(spark, tmp_path):
    samples = [generate_text(seed, 50, 30).encode() for seed in range(200)]
    zstd_dict = zstandard.train_dictionary(2000, samples)
    nested_payload = (
        random.Random(0).randbytes(5000)
        + compress_records(b"not a record of this archive")[0]
    )
    frames = compress_records(*samples, nested_payload, dict_data=zstd_dict)
    frames[70], frames[130] = b"not a frame", frames[130][:-6] + b"broken"
    (tmp_path / "a big.warc.zst").write_bytes(
        build_dictionary_frame(zstd_dict.as_bytes()) + b"".join(frames)
    )
    (tmp_path / "small.warc.zst").write_bytes(compress_records(b"small")[0])
    unsplit_df, split_df = (
        read_archives(spark, str(tmp_path), size) for size in (1 << 20, 3000)
    )
    assert (unsplit_df.count(), unsplit_df.where("error IS NULL").count()) == (202, 200)
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_rows_equal(split_df, unsplit_df.collect())


def test_reads_large_archive_in_bounded_memory(tmp_path):
    path = tmp_path / "large.warc.zst"
    path.write_bytes(compress_records(random.Random(0).randbytes(100_000))[0] * 1000)
    tracemalloc.start()
    try:
        with closing(FileBytes(path.as_uri())) as archive:
            assert (
                sum(len(record.payload) for _, record in read_records(archive)) == 10**8
            )
        assert tracemalloc.get_traced_memory()[1] < 10**8 / 5
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("states_size", [True, False])
def test_record_size_limit_is_configurable(states_size):
    archive = b"".join(
        compress_records(b"a", b"b" * 5000, b"c", write_content_size=states_size)
    )
    _, (_, error), (_, last_record) = read_records(archive, max_record_bytes=1000)
    assert "max_record_bytes" in str(error) and last_record.payload == b"c"
    all_records = read_records(archive, max_record_bytes=None)
    assert [len(record.payload) for _, record in all_records] == [1, 5000, 1]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no WARC header"),
        (b"Length: 4", b"Length: 5", "Content-Length"),
        (b"Length: 4", b"Length: -4", "Content-Length"),
        (b"WARC-Date", b"Other", "missing warc-date"),
        (b"WARC-Type:", b"WARC-Type", "without a colon"),
        (b"body", b"bodY", "Digest"),
    ],
)
def test_headers_lengths_and_digests_are_validated(old, new, complaint):
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    record = serialize_record(
        WARC_HEADERS | {"WARC-Payload-Digest": f"sha1:{digest}"}, b"body"
    )
    assert parse_record(record).payload == b"body"
    with pytest.raises(InvalidRecordError, match=complaint):
        parse_record(record.replace(old, new))


def test_report_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    report_df = queries.archive_round_trip(spark, str(folder))
    assert_equals_sql(report_df, folder, "pages", queries_sql.ARCHIVE_ROUND_TRIP)
