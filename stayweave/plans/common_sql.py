"""Shared fragments of the DuckDB reference SQL used to test the plans.

The SQL is deliberately simple: it uses row-level joins and windows wherever the Spark plans
pre-aggregate or split their work. It reads from views named after the input tables.
"""

from __future__ import annotations


def parse_date_sql(expr: str) -> str:
    date_prefix = (
        rf"regexp_extract({expr}, '^\s*(\d{{4}}-\d{{1,2}}-\d{{1,2}})(\D|$)', 1)"
    )
    return f"CASE WHEN {date_prefix} NOT LIKE '0000%' THEN TRY_CAST({date_prefix} AS DATE) END"


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_decimal_sql(expr: str) -> str:
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def to_utc_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def snap_to_zero_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END"


def is_usable_point_sql(lat: str, lng: str) -> str:
    # DuckDB skips range predicates it can resolve from Parquet statistics, which exclude NaN.
    in_range = f"isfinite({lat}) AND {lat} >= -90 AND {lat} < 90"
    return f"coalesce({in_range} AND isfinite({lng}), false)"


def cell_column_sql(lng: str) -> str:
    cell_offset = (
        f"TRY_CAST(floor(({lng} % 360) / 0.3515625::DOUBLE) AS SMALLINT)::BIGINT"
    )
    return f"(({cell_offset} + 1536) % 1024)"


def cell_row_sql(lat: str) -> str:
    return f"(TRY_CAST(floor({lat} / 0.17578125::DOUBLE) AS SMALLINT)::BIGINT + 512)"


def encode_cell_sql(column: str, row: str) -> str:
    cell_code = (
        f"list_sum([((({column} >> b) & 1) * 2 + (({row} >> b) & 1)) << (2 * b) "
        "FOR b IN range(10)])::BIGINT"
    )
    base32_char = "'0123456789bcdefghjkmnpqrstuvwxyz'[((code >> s) & 31) + 1]"
    return f"[array_to_string([{base32_char} FOR s IN [15, 10, 5, 0]], '') FOR code IN [{cell_code}]][1]"


def geohash_sql(lat: str, lng: str) -> str:
    return f"CASE WHEN {is_usable_point_sql(lat, lng)} THEN {encode_cell_sql(cell_column_sql(lng), cell_row_sql(lat))} END"


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin(radians({lng_b} - {lng_a}) / 2), 2))))"""


def nearest_site_cte(table: str, key: str) -> str:
    """Build the `nearest` CTE: the closest site within 50 km per `key`. Requires `readings`."""
    return f"""
sites AS (
    SELECT DISTINCT lat AS site_lat, lng AS site_lng, geohash AS site_cell FROM readings
    WHERE geohash IS NOT NULL AND lng BETWEEN -180 AND 180 AND celsius IS NOT NULL),
nearest AS (
    SELECT {key}, sites.*, {distance_km("lat", "lng", "site_lat", "site_lng")} AS distance_km
    FROM (SELECT * FROM {table} WHERE {is_usable_point_sql("lat", "lng")}), sites
    WHERE distance_km <= 50
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY round(distance_km, 9), site_lat, site_lng) = 1)"""


def stay_type_sql(nights: str) -> str:
    return f"""CASE WHEN {nights} = 1 THEN 'short_stay'
        WHEN {nights} BETWEEN 2 AND 6 THEN 'standard_stay'
        WHEN {nights} BETWEEN 7 AND 13 THEN 'standard_extended_stay'
        WHEN {nights} BETWEEN 14 AND 30 THEN 'long_stay' ELSE 'erroneous_data' END"""


def build_repaired_cte(table: str) -> str:
    """Build the `repaired` CTE: bookings with ordered dates, `swap_ci_co`, `nights` and `year`."""
    return f"""
parsed AS (
    SELECT * REPLACE ({parse_date_sql("srch_ci")} AS srch_ci, {parse_date_sql("srch_co")} AS srch_co,
                      {to_utc_sql("booked_at")} AS booked_at)
    FROM {table}),
swapped AS (
    SELECT * REPLACE (CASE WHEN srch_co < srch_ci THEN srch_co ELSE srch_ci END AS srch_ci,
                      CASE WHEN srch_co < srch_ci THEN srch_ci ELSE srch_co END AS srch_co),
           CASE WHEN srch_co < srch_ci THEN true END AS swap_ci_co
    FROM parsed),
repaired AS (
    SELECT *, (srch_co - srch_ci)::INTEGER AS nights,
           coalesce(year(srch_ci)::VARCHAR, 'Unknown') AS year,
           coalesce(srch_children_cnt > 0, false) AS with_children
    FROM swapped)"""


def parse_payloads_sql(table: str) -> str:
    return f"""(
    SELECT *, CASE WHEN json_valid(text) THEN
                  CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS payload
    FROM (SELECT * REPLACE ({to_utc_sql("msg_time")} AS msg_time), try(decode(value)) AS text
          FROM {table}))"""


def _text_fields_sql(*names: str) -> str:
    return ", ".join(f"payload ->> '{name}' AS {name}" for name in names)


def _number_fields_sql(*names: str) -> str:
    return ", ".join(
        f"CASE WHEN json_type(payload, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN (payload ->> '{name}')::DOUBLE END AS {name}"
        for name in names
    )


BOOKING_COLUMNS = """id, hotel_id, srch_ci, srch_co, srch_children_cnt, srch_adults_cnt,
    srch_rm_cnt, user_id, booked_at, channel, note"""

HOTEL_COLUMNS = "Name, Country, City, Address, Latitude, Longitude, Geohash"

REPAIRED_CTE = build_repaired_cte("bookings")

# Requires `repaired`. Defines `idle` (one row per booking) and `invalid` (one per invalid hotel).
IDLE_CTE = f"""
idle AS (
    SELECT *, (srch_ci - pred_ci)::INTEGER AS idle_days
    FROM (SELECT *, CASE WHEN srch_ci IS NOT NULL THEN lag(srch_ci) OVER (
                     PARTITION BY hotel_id
                     ORDER BY srch_ci NULLS FIRST, {BOOKING_COLUMNS}, swap_ci_co)
                 END AS pred_ci
          FROM repaired)),
invalid AS (
    SELECT hotel_id, count(*)::INTEGER AS gaps, max(idle_days) AS max_idle_days
    FROM idle WHERE hotel_id IS NOT NULL AND idle_days > 2 AND idle_days < 30
    GROUP BY hotel_id)"""

# `hotel_records` has all records, `listings` those with an integer id, `hotels` the latest per id.
LISTINGS_CTE = rf"""
hotel_records AS (
    SELECT msg_partition, msg_offset, msg_time, payload IS NOT NULL AS well_formed,
           payload ->> 'Id' AS raw_id, {_text_fields_sql(*HOTEL_COLUMNS.split(", "))},
           CASE WHEN regexp_full_match(payload ->> 'Id', '\s*[+-]?\d+\s*')
                THEN TRY_CAST(payload ->> 'Id' AS BIGINT) END AS hotel_id
    FROM {parse_payloads_sql("hotel_messages")}),
listings AS (
    SELECT *, {parse_decimal_sql("Latitude")} AS lat, {parse_decimal_sql("Longitude")} AS lng
    FROM hotel_records WHERE hotel_id IS NOT NULL),
hotels AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (
        PARTITION BY hotel_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1)"""

WEATHER_MESSAGES_CTE = f"""
messages AS (
    SELECT msg_partition, msg_offset, {_text_fields_sql("geohash")},
           {_number_fields_sql("lng", "lat", "avg_tmpr_f", "avg_tmpr_c")},
           {_text_fields_sql("wthr_date", "year", "month", "day")}
    FROM {parse_payloads_sql("weather_messages")})"""

# `readings` is the union of both weather tables; `daily` has one row per cell and valid date.
WEATHER_CTE = f"""
readings AS (
    SELECT *, {geohash_sql("lat", "lng")} AS geohash, {parse_date_sql("wthr_date")} AS date,
           {finite_or_null_sql("avg_tmpr_c")} AS celsius, {finite_or_null_sql("avg_tmpr_f")} AS fahrenheit
    FROM (SELECT *, 'weather' AS source FROM weather
          UNION ALL BY NAME SELECT *, 'weather_v2' AS source FROM weather_v2)),
daily AS (
    SELECT geohash, date AS wthr_date, avg(celsius) AS avg_tmpr_c FROM readings
    WHERE geohash IS NOT NULL AND date IS NOT NULL AND celsius IS NOT NULL
    GROUP BY geohash, date)"""

TYPE_COUNT_COLUMNS = """count(*) FILTER (stayType = 'erroneous_data') AS erroneous_data_cnt,
    count(*) FILTER (stayType = 'short_stay') AS short_stay_cnt,
    count(*) FILTER (stayType = 'standard_stay') AS standard_stay_cnt,
    count(*) FILTER (stayType = 'standard_extended_stay') AS standard_extended_stay_cnt,
    count(*) FILTER (stayType = 'long_stay') AS long_stay_cnt"""
