"""DuckDB SQL for the plans in `ingestion`."""

from stayweave.plans.common_sql import (
    HOTEL_COLUMNS,
    LISTINGS_CTE,
    WEATHER_CTE,
    WEATHER_MESSAGES_CTE,
    parse_date_sql,
    finite_or_null_sql,
    geohash_sql,
    snap_to_zero_sql,
    is_usable_point_sql,
    to_utc_sql,
)

_RECORD_COLUMNS = f"msg_offset, msg_partition, topic, {to_utc_sql('msg_time')} AS msg_time, msg_key, value"

RAW_BOOKINGS = (
    f"SELECT * REPLACE ({to_utc_sql('booked_at')} AS booked_at) FROM bookings"
)

HOTEL_TOPIC_RECORDS = f"SELECT {_RECORD_COLUMNS} FROM hotel_messages"

WEATHER_TOPIC_RECORDS = f"SELECT {_RECORD_COLUMNS} FROM weather_messages"

DECODE_HOTEL_TOPIC = f"""
WITH {LISTINGS_CTE}
SELECT msg_partition, msg_offset, raw_id AS Id, {HOTEL_COLUMNS}, hotel_id FROM hotel_records"""

DECODE_WEATHER_TOPIC = f"WITH {WEATHER_MESSAGES_CTE} SELECT * FROM messages"

MERGE_WEATHER_FILES = f"""
WITH {WEATHER_CTE}
SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, precip_mm, geohash
FROM readings"""

WEATHER_SITE_CELLS = f"""
WITH {WEATHER_CTE}
SELECT lat, lng, count(*) AS count, geohash FROM readings GROUP BY lat, lng, geohash"""

CONSOLIDATE_WEATHER_ARCHIVE = f"""
WITH {WEATHER_CTE}, {WEATHER_MESSAGES_CTE},
every_reading AS (
    SELECT lat, lng, source, {parse_date_sql("wthr_date")} AS date,
           list_position(['weather_v2', 'weather', 'weather_messages'], source) AS priority,
           coalesce({finite_or_null_sql("avg_tmpr_c")}, ({finite_or_null_sql("avg_tmpr_f")} - 32) / 1.8::DOUBLE) AS celsius
    FROM (SELECT lat, lng, wthr_date, avg_tmpr_c, avg_tmpr_f, source FROM readings
          UNION ALL
          SELECT lat, lng, wthr_date, avg_tmpr_c, avg_tmpr_f, 'weather_messages' FROM messages)
    WHERE {is_usable_point_sql("lat", "lng")}),
medians AS (
    SELECT lat, lng, date, source, priority, median(celsius) AS median_c, count(*) AS own
    FROM every_reading WHERE date IS NOT NULL AND celsius IS NOT NULL GROUP BY ALL)
SELECT lat, lng, date AS wthr_date, {geohash_sql("lat", "lng")} AS geohash,
       {snap_to_zero_sql("median_c")} AS avg_tmpr_c, source,
       (sum(own) OVER site_day)::BIGINT AS readings,
       year(date)::INTEGER AS year, month(date)::INTEGER AS month
FROM medians
WINDOW site_day AS (PARTITION BY lat, lng, date)
QUALIFY priority = min(priority) OVER site_day"""
