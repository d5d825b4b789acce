"""DuckDB SQL for the plans in `quality`."""

from stayweave.plans.common_sql import (
    BOOKING_COLUMNS,
    HOTEL_COLUMNS,
    IDLE_CTE,
    LISTINGS_CTE,
    REPAIRED_CTE,
    WEATHER_CTE,
    WEATHER_MESSAGES_CTE,
    parse_date_sql,
    parse_decimal_sql,
    distance_km,
    finite_or_null_sql,
    geohash_sql,
    parse_payloads_sql,
    is_usable_point_sql,
    to_utc_sql,
)
from stayweave.plans.statistics_sql import WITH_TEMPERATURES

_PUBLISHED_CTE = """
published AS (
    SELECT hotel_id, count(*) AS messages, count(Name) AS names FROM listings GROUP BY hotel_id)"""

QUARANTINE_BOOKINGS = f"""
WITH {LISTINGS_CTE}, {_PUBLISHED_CTE},
dated AS (SELECT *, {parse_date_sql("srch_ci")} AS ci, {parse_date_sql("srch_co")} AS co FROM bookings)
SELECT id, hotel_id, srch_ci, srch_co,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN hotel_id IS NULL THEN 'no_hotel_id'
            WHEN messages IS NULL THEN 'unknown_hotel'
            WHEN ci IS NULL THEN 'no_check_in'
            WHEN co IS NULL THEN 'no_check_out'
            WHEN ci = co THEN 'zero_nights'
            WHEN abs(co - ci) > 30 THEN 'over_30_nights' END AS reason
FROM dated LEFT JOIN published USING (hotel_id)
WHERE reason IS NOT NULL"""

QUARANTINE_HOTEL_MESSAGES = f"""
WITH {LISTINGS_CTE}
SELECT msg_partition, msg_offset, raw_id,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN hotel_id IS NULL THEN 'bad_id'
            WHEN Name IS NULL OR trim(Name, ' ') = '' THEN 'no_name'
            WHEN Geohash IS NULL OR NOT regexp_full_match(Geohash, '[0-9b-hjkmnp-z]{{4}}')
                THEN 'bad_geohash' END AS reason
FROM hotel_records WHERE reason IS NOT NULL"""

QUARANTINE_WEATHER = f"""
WITH {WEATHER_CTE}
SELECT source, lat, lng, wthr_date, avg_tmpr_c, avg_tmpr_f,
       CASE WHEN NOT {is_usable_point_sql("lat", "lng")} THEN 'bad_point'
            WHEN date IS NULL THEN 'bad_date'
            WHEN celsius IS NULL THEN 'no_temperature'
            WHEN abs(fahrenheit - (1.8 * celsius + 32)) > 1 THEN 'unit_mismatch'
            WHEN {parse_decimal_sql("year")} IS DISTINCT FROM year(date)
              OR {parse_decimal_sql("month")} IS DISTINCT FROM month(date)
              OR {parse_decimal_sql("day")} IS DISTINCT FROM day(date) THEN 'misfiled' END AS reason
FROM readings WHERE reason IS NOT NULL"""

RECONCILE_CLEANING = f"""
WITH {REPAIRED_CTE}, {IDLE_CTE}, {LISTINGS_CTE}, {_PUBLISHED_CTE}
SELECT year, outcome, count(*) AS input_rows,
       sum(CASE WHEN outcome = 'kept' THEN messages ELSE 0 END)::BIGINT AS output_rows
FROM (SELECT year, messages,
             CASE WHEN hotel_id IS NULL THEN 'no_hotel_id'
                  WHEN gaps IS NOT NULL THEN 'invalid_hotel'
                  WHEN messages IS NULL THEN 'unknown_hotel' ELSE 'kept' END AS outcome
      FROM repaired LEFT JOIN invalid USING (hotel_id) LEFT JOIN published USING (hotel_id))
GROUP BY year, outcome"""

RECONCILE_STAY_STATISTICS = f"""{WITH_TEMPERATURES}, {_PUBLISHED_CTE}
SELECT outcome, count(*) AS booking_rows,
       sum(CASE WHEN outcome = 'counted' THEN names ELSE 0 END)::BIGINT AS counted_pairs
FROM (SELECT names,
             CASE WHEN messages IS NULL THEN 'unknown_hotel'
                  WHEN id IS NULL THEN 'no_id'
                  WHEN days IS NULL THEN 'no_nights'
                  WHEN avg_tmpr_c IS NULL THEN 'no_weather'
                  WHEN avg_tmpr_c <= 0 THEN 'cold'
                  WHEN names = 0 THEN 'no_name' ELSE 'counted' END AS outcome
      FROM repaired LEFT JOIN published USING (hotel_id) LEFT JOIN temperatures USING (id))
GROUP BY outcome"""

UNKNOWN_HOTEL_IDS = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}
SELECT hotel_id, count(*) AS bookings, min(srch_ci) AS first_ci, max(srch_ci) AS last_ci
FROM repaired ANTI JOIN listings USING (hotel_id)
WHERE hotel_id IS NOT NULL GROUP BY hotel_id"""

AUDIT_HOTEL_GEOHASHES = f"""
WITH {LISTINGS_CTE}
SELECT *, CASE WHEN computed_geohash IS NULL THEN 'no_point'
               WHEN Geohash IS NULL THEN 'missing'
               WHEN Geohash = computed_geohash THEN 'match' ELSE 'differs' END AS status
FROM (SELECT hotel_id, Geohash, {geohash_sql("lat", "lng")} AS computed_geohash FROM hotels)"""

RECONCILE_WEATHER_FEEDS = f"""
WITH {WEATHER_CTE}, {WEATHER_MESSAGES_CTE},
topic AS (
    SELECT cell AS geohash, date AS wthr_date, avg(celsius) AS topic_c
    FROM (SELECT {geohash_sql("lat", "lng")} AS cell, {parse_date_sql("wthr_date")} AS date,
                 {finite_or_null_sql("avg_tmpr_c")} AS celsius FROM messages)
    WHERE cell IS NOT NULL AND date IS NOT NULL AND celsius IS NOT NULL GROUP BY cell, date),
files AS (
    SELECT geohash, wthr_date, avg_tmpr_c AS files_c FROM daily SEMI JOIN topic USING (wthr_date))
SELECT geohash, wthr_date, files_c, topic_c,
       CASE WHEN topic_c IS NULL THEN 'files_only'
            WHEN files_c IS NULL THEN 'topic_only'
            WHEN abs(files_c - topic_c) > 0.000001 THEN 'differs' END AS status
FROM files FULL JOIN topic USING (geohash, wthr_date) WHERE status IS NOT NULL"""

DOUBLE_SUBMITTED_BOOKINGS = f"""
WITH {REPAIRED_CTE}
SELECT user_id, hotel_id, srch_ci, srch_co, min(id) AS first_id,
       count(DISTINCT id) AS distinct_ids, count(*) AS booking_rows
FROM repaired
WHERE id IS NOT NULL AND user_id IS NOT NULL AND hotel_id IS NOT NULL AND nights IS NOT NULL
GROUP BY user_id, hotel_id, srch_ci, srch_co HAVING distinct_ids >= 2"""

REUSED_BOOKING_IDS = f"""
WITH {REPAIRED_CTE}
SELECT id, count(*) AS booking_rows, count(DISTINCT (hotel_id, srch_ci, srch_co)) AS stays,
       count(DISTINCT hotel_id) > 1 AS spans_hotels,
       min(nights) FILTER (nights > 0) AS fewest_nights,
       max(nights) FILTER (nights > 0) AS most_nights
FROM repaired WHERE id IS NOT NULL GROUP BY id HAVING stays > 1"""

TOPIC_PARTITION_HEALTH = f"""
WITH records AS (
    SELECT *, lag(msg_time) OVER in_order AS time_before,
           lag(msg_offset) OVER in_order AS offset_before
    FROM (FROM {parse_payloads_sql("hotel_messages")} UNION ALL FROM {parse_payloads_sql("weather_messages")})
    WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset))
SELECT topic, msg_partition, count(*) AS records,
       coalesce(sum(msg_offset - offset_before - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (msg_time < time_before) AS backdated,
       count(*) FILTER (payload IS NULL) AS malformed
FROM records GROUP BY topic, msg_partition"""

WEATHER_SITE_HEALTH = f"""
WITH {WEATHER_CTE},
measured AS (
    SELECT * FROM readings WHERE geohash IS NOT NULL AND date IS NOT NULL AND celsius IS NOT NULL),
flat AS (
    SELECT lat, lng, min(celsius) AS value, date - (row_number() OVER (
        PARTITION BY lat, lng, min(celsius) ORDER BY date))::INTEGER AS run
    FROM measured GROUP BY lat, lng, date HAVING count(DISTINCT celsius) = 1),
longest AS (
    SELECT lat, lng, max(days) AS days
    FROM (SELECT lat, lng, count(*) AS days FROM flat GROUP BY lat, lng, value, run)
    GROUP BY lat, lng)
SELECT lat, lng, min(date) AS first_day, max(date) AS last_day,
       last_day - first_day + 1 - count(DISTINCT date) AS missing_days,
       count(*) FILTER (celsius < -90 OR celsius > 55) AS spikes,
       coalesce(max(days), 0)::INTEGER AS longest_flat_days
FROM measured LEFT JOIN longest USING (lat, lng) GROUP BY lat, lng"""

IDLE_BAND_SENSITIVITY = f"""
WITH {REPAIRED_CTE}, {IDLE_CTE},
choices AS (SELECT unnest(range(2, 30))::INTEGER AS min_gap),
removed AS (
    SELECT DISTINCT min_gap, hotel_id FROM choices JOIN idle ON idle_days BETWEEN min_gap AND 29)
SELECT min_gap, count(DISTINCT repaired.hotel_id) AS hotels, count(repaired.hotel_id) AS bookings
FROM choices LEFT JOIN removed USING (min_gap)
LEFT JOIN repaired ON repaired.hotel_id = removed.hotel_id
GROUP BY min_gap"""


def _build_profile_queries(
    source: str, table: str, column_exprs: dict[str, str]
) -> list[str]:
    return [
        f"""
SELECT '{source}' AS source, '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing,
       coalesce(sum(n) FILTER (trim(value::VARCHAR, ' ') = ''), 0)::BIGINT AS blank,
       count(value) AS distinct_values, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT {expr} AS value, count(*) AS n FROM {table} GROUP BY ALL)"""
        for name, expr in column_exprs.items()
    ]


def _identity_column_map(column_names: str) -> dict[str, str]:
    return {name.strip(): name.strip() for name in column_names.split(",")}


_BOOKING_PROFILE_EXPRS = _identity_column_map(BOOKING_COLUMNS) | {
    "booked_at": to_utc_sql("booked_at")
}
_WEATHER_PROFILE_EXPRS = {
    name: finite_or_null_sql(name)
    for name in ("lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "precip_mm")
}

PROFILE_RAW_INPUTS = f"WITH {LISTINGS_CTE}, {WEATHER_CTE}" + " UNION ALL".join(
    _build_profile_queries("bookings", "bookings", _BOOKING_PROFILE_EXPRS)
    + _build_profile_queries(
        "hotels",
        "hotel_records",
        {"Id": "raw_id"} | _identity_column_map(HOTEL_COLUMNS),
    )
    + _build_profile_queries(
        "weather",
        "readings",
        _WEATHER_PROFILE_EXPRS | _identity_column_map("wthr_date, year, month, day"),
    )
)

SCREEN_WEATHER_BY_NEIGHBOURS = f"""
WITH {WEATHER_CTE},
measured AS MATERIALIZED (
    SELECT lat, lng, date AS wthr_date, celsius AS avg_tmpr_c FROM readings
    WHERE {is_usable_point_sql("lat", "lng")} AND date IS NOT NULL AND celsius IS NOT NULL),
sites AS (SELECT DISTINCT lat, lng FROM measured),
near AS (
    SELECT own.*, other.lat AS near_lat, other.lng AS near_lng FROM sites own, sites other
    WHERE (own.lat <> other.lat OR own.lng <> other.lng)
      AND {distance_km("own.lat", "own.lng", "other.lat", "other.lng")} <= 50),
around AS (
    SELECT near.lat, near.lng, wthr_date, count(DISTINCT (near_lat, near_lng)) AS sites,
           list(avg_tmpr_c ORDER BY avg_tmpr_c) AS rising,
           (rising[(len(rising) + 1) // 2] + rising[len(rising) // 2 + 1]) / 2 AS neighbour_c
    FROM near JOIN measured ON measured.lat = near_lat AND measured.lng = near_lng
    GROUP BY near.lat, near.lng, wthr_date)
SELECT measured.*, coalesce(sites, 0) AS neighbour_sites, neighbour_c,
       CASE WHEN neighbour_sites < 3 THEN 'unchecked'
            WHEN abs(avg_tmpr_c - neighbour_c) > 10 THEN 'outlier' ELSE 'plausible' END AS status
FROM measured LEFT JOIN around USING (lat, lng, wthr_date)"""
