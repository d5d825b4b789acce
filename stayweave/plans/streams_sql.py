"""DuckDB SQL for the expected output of the plans in `streams` after all input is processed."""

from stayweave.plans.common_sql import (
    HOTEL_COLUMNS,
    IDLE_CTE,
    LISTINGS_CTE,
    REPAIRED_CTE,
    WEATHER_CTE,
    WEATHER_MESSAGES_CTE,
    parse_date_sql,
    finite_or_null_sql,
    stay_type_sql,
    to_utc_sql,
)
from stayweave.plans.ingestion_sql import HOTEL_TOPIC_RECORDS, WEATHER_TOPIC_RECORDS
from stayweave.plans.statistics_sql import (
    STAY_COUNTS_CTES,
    FILE_CELL_MEANS_CTE,
    STAY_REPORT_SELECT,
)

STREAM_HOTEL_DIRECTORY = f"""
WITH {LISTINGS_CTE}
SELECT hotel_id, {HOTEL_COLUMNS}, msg_time AS updated_at,
       (SELECT count(*) FROM listings WHERE hotel_id = hotels.hotel_id) AS messages
FROM hotels"""

STREAM_DAILY_CELL_WEATHER = f"""
WITH {WEATHER_MESSAGES_CTE}
SELECT geohash, date AS wthr_date, count(*) AS readings,
       avg({finite_or_null_sql("avg_tmpr_c")}) AS avg_tmpr_c, avg({finite_or_null_sql("avg_tmpr_f")}) AS avg_tmpr_f
FROM (SELECT *, {parse_date_sql("wthr_date")} AS date FROM messages)
WHERE geohash IS NOT NULL AND date IS NOT NULL GROUP BY geohash, date"""

STREAM_ENRICHED_BOOKINGS = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}
SELECT id, hotel_id, srch_ci, srch_co, swap_ci_co, Name, Country, City, Geohash, year
FROM repaired LEFT JOIN hotels USING (hotel_id)"""

STREAM_DISTINCT_BOOKINGS = f"""
SELECT DISTINCT * REPLACE ({to_utc_sql("booked_at")} AS booked_at) FROM bookings"""

STREAM_INVALID_HOTELS = f"WITH {REPAIRED_CTE}, {IDLE_CTE} SELECT * FROM invalid"

STREAM_STAY_STATISTICS = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}, {WEATHER_CTE}, {FILE_CELL_MEANS_CTE},
stays AS (
    SELECT Name, with_children, {stay_type_sql("nights")} AS stayType
    FROM repaired JOIN hotels USING (hotel_id)
    WHERE nights > 0 AND Geohash IN (SELECT geohash FROM means GROUP BY geohash HAVING avg(c) > 0)),
{STAY_COUNTS_CTES} {STAY_REPORT_SELECT}"""

STREAM_BOOKING_FEED_HEALTH = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}
SELECT date_trunc('hour', booked_at) AS hour_start, count(*) AS bookings,
       count(swap_ci_co) AS reversed, count(*) - count(nights) AS undated,
       count(*) - count(msg_time) AS without_hotel
FROM repaired LEFT JOIN hotels USING (hotel_id) GROUP BY hour_start"""

STREAM_GUEST_SESSIONS = f"""
WITH {REPAIRED_CTE},
marked AS (
    SELECT *, coalesce(booked_at > INTERVAL 30 MINUTE
                       + lag(booked_at) OVER (PARTITION BY user_id ORDER BY booked_at),
                       true) AS opens
    FROM repaired WHERE user_id IS NOT NULL AND booked_at IS NOT NULL),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY booked_at) AS session
    FROM marked)
SELECT user_id, min(booked_at) AS session_start, max(booked_at) AS session_end,
       count(*) AS bookings, count(DISTINCT hotel_id) AS hotels
FROM numbered GROUP BY user_id, session"""

STREAM_CHECK_IN_WEATHER = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}, {WEATHER_MESSAGES_CTE}
SELECT id, hotel_id, srch_ci, m.msg_partition, m.msg_offset, avg_tmpr_c
FROM repaired JOIN hotels h USING (hotel_id)
JOIN (SELECT *, {parse_date_sql("wthr_date")} AS date FROM messages WHERE isfinite(avg_tmpr_c)) m
    ON m.geohash = h.Geohash AND date = srch_ci"""

_MSG_MONTH_EXPR = "strftime(msg_time, '%Y-%m') AS msg_month"

ARCHIVE_HOTEL_TOPIC = f"SELECT *, {_MSG_MONTH_EXPR} FROM ({HOTEL_TOPIC_RECORDS})"

ARCHIVE_WEATHER_TOPIC = f"SELECT *, {_MSG_MONTH_EXPR} FROM ({WEATHER_TOPIC_RECORDS})"
