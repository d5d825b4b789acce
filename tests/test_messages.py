"""Tests for message decoding. All payloads, including the malformed ones, are synthetic."""

import pytest

from stayweave.operators.messages import HOTEL_PAYLOAD, decode_hotels, decode_weather
from tests.comparing import assert_rows_equal

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"oops",
    b"12",
    b"null",
    b'[{"Id":"1"}]',
    b'{"Id":"1","Name":"cut',
    b'{"Id":"1","Name":"cut"',
    b'{"Id":"1",}',
    b'{"Id":"1"} and more',
    b'{"Id":"1"}}',
    b'{"Id":"1"}]',
    b'{"Id":"1"},{"Id":"2"}',
    b'{"Id":"1","Name":"A"}, null] junk',
    b'{"Id":"1"}, {"_seal":0}] junk',
    b'{"Id":01}',
    b"{'Id':'1'}",
    b'{"Id":"1","Name":NaN}',
    b'{"Id":"1","Name":"\xff"}',
]


def make_records_df(spark, payloads):
    return spark.createDataFrame([(payload,) for payload in payloads], "value binary")


def test_malformed_payloads_decode_to_null_fields(spark):
    decoded = decode_hotels(make_records_df(spark, MALFORMED_PAYLOADS))
    expected_row = (False, None, *[None] * len(HOTEL_PAYLOAD))
    fields = decoded.select("well_formed", "hotel_id", *HOTEL_PAYLOAD)
    assert_rows_equal(fields, [expected_row] * len(MALFORMED_PAYLOADS))


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        (b'{"Id":12,"Name":true}', ("12", "true", 12)),
        (
            b' {"Id":" 12 ","Name":"\\u00c9 \\"x\\"\\n","Stars":[4]}\n',
            (" 12 ", 'É "x"\n', 12),
        ),
        (b'{"id":"12","name":"lower"}', (None, None, None)),
        (b'{"Id":"12.7","Name":null}', ("12.7", None, None)),
        (b'{"Id":1e3,"Name": 48.10 }', ("1e3", "48.10", None)),
        (
            b'{"Name":12345678901234567890.5,"Id":-0}',
            ("-0", "12345678901234567890.5", 0),
        ),
        (b'{"Name":"\\"Id\\":1.0, x","_seal":5}', (None, '"Id":1.0, x', None)),
        (b"{}", (None, None, None)),
    ],
)
def test_hotel_fields_preserve_original_text(spark, payload, expected):
    decoded = decode_hotels(make_records_df(spark, [payload]))
    assert_rows_equal(
        decoded.select("Id", "Name", "hotel_id", "well_formed"), [(*expected, True)]
    )


def test_non_numeric_value_nulls_only_its_own_field(spark):
    values = ['"n/a"', '"1.5"', '"NaN"', '""', "true", "[1]", '{"a":1}']
    payloads = [
        f'{{"lat":2,"avg_tmpr_c":{value},"year":2024}}'.encode() for value in values
    ]
    decoded = decode_weather(make_records_df(spark, payloads))
    assert_rows_equal(
        decoded.select("lat", "avg_tmpr_c", "year"), [(2.0, None, "2024")] * len(values)
    )
