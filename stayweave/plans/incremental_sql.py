"""DuckDB SQL for the final table state produced by the plans in `incremental`."""

from stayweave.plans.cleaning_sql import CLEANED_CTE
from stayweave.plans.common_sql import (
    BOOKING_COLUMNS,
    HOTEL_COLUMNS,
    IDLE_CTE,
    LISTINGS_CTE,
    WEATHER_CTE,
    build_repaired_cte,
    to_utc_sql,
)

_STORED_CTE = """
stored AS (
    SELECT * FROM (SELECT *, 0 AS delivery_no FROM bookings UNION ALL SELECT * FROM late_bookings)
    QUALIFY id IS NULL OR delivery_no = max(delivery_no) OVER (PARTITION BY id))"""

HOTEL_HISTORY = f"""
WITH {LISTINGS_CTE},
opening AS (
    SELECT * FROM listings
    WINDOW in_order AS (PARTITION BY hotel_id ORDER BY msg_time, msg_partition, msg_offset)
    QUALIFY lag([{HOTEL_COLUMNS}]) OVER in_order IS DISTINCT FROM [{HOTEL_COLUMNS}])
SELECT hotel_id, (row_number() OVER in_order)::INTEGER AS version, {HOTEL_COLUMNS},
       msg_time AS valid_from, lead(msg_time) OVER in_order AS valid_to
FROM opening
WINDOW in_order AS (PARTITION BY hotel_id ORDER BY msg_time, msg_partition, msg_offset)"""

UPSERT_LATE_BOOKINGS = f"""
WITH {_STORED_CTE}
SELECT * REPLACE ({to_utc_sql("booked_at")} AS booked_at) FROM stored"""

REFRESH_CLEANED_BOOKINGS = f"""
WITH {_STORED_CTE}, {build_repaired_cte("stored")}, {IDLE_CTE}, {LISTINGS_CTE}, {CLEANED_CTE}
SELECT id, hotel_id, srch_ci, srch_co, Name, year FROM cleaned"""

BOOKING_CHANGE_FEED = f"""
WITH delivered AS (SELECT *, 0 AS delivery_no FROM bookings UNION ALL SELECT * FROM late_bookings),
new AS (SELECT delivery_no, {BOOKING_COLUMNS} FROM late_bookings),
old AS (
    SELECT later.delivery_no, earlier.* EXCLUDE (delivery_no)
    FROM (SELECT DISTINCT id, delivery_no FROM late_bookings) later
    JOIN delivered earlier ON earlier.id = later.id AND earlier.delivery_no < later.delivery_no
    QUALIFY earlier.delivery_no
        = max(earlier.delivery_no) OVER (PARTITION BY later.id, later.delivery_no))
SELECT * REPLACE ({to_utc_sql("booked_at")} AS booked_at) FROM (
    SELECT delivery_no, 'added' AS change, {BOOKING_COLUMNS} FROM (FROM new EXCEPT ALL FROM old)
    UNION ALL
    SELECT delivery_no, 'removed', {BOOKING_COLUMNS} FROM (FROM old EXCEPT ALL FROM new))"""

UPSERT_DAILY_CELL_WEATHER = f"""
WITH {WEATHER_CTE}
SELECT geohash, date AS wthr_date, count(*) AS readings, avg(celsius) AS avg_tmpr_c,
       CASE WHEN bool_and(source = 'weather_v2') THEN 'inserted'
            WHEN bool_and(source = 'weather') THEN 'unchanged' ELSE 'updated' END AS change
FROM readings WHERE geohash IS NOT NULL AND date IS NOT NULL AND celsius IS NOT NULL
GROUP BY geohash, date"""
