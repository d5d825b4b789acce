"""DuckDB SQL for the plans in `statistics`."""

from stayweave.plans.cleaning_sql import CLEANED_CTE
from stayweave.plans.common_sql import (
    IDLE_CTE,
    LISTINGS_CTE,
    REPAIRED_CTE,
    TYPE_COUNT_COLUMNS,
    WEATHER_CTE,
    WEATHER_MESSAGES_CTE,
    finite_or_null_sql,
    nearest_site_cte,
    stay_type_sql,
)

_BOOKING_LISTINGS_CTE = """
pairs AS (SELECT repaired.*, Name, Geohash FROM repaired JOIN listings USING (hotel_id))"""

FILE_CELL_MEANS_CTE = """
means AS (
    SELECT geohash, avg(celsius) AS c, avg(fahrenheit) AS f FROM readings
    GROUP BY geohash, wthr_date)"""

_TOPIC_CELL_MEANS_CTE = f"""
means AS (
    SELECT geohash, avg({finite_or_null_sql("avg_tmpr_c")}) AS c, avg({finite_or_null_sql("avg_tmpr_f")}) AS f
    FROM messages GROUP BY geohash, wthr_date)"""

# Join each booking-listing pair to all daily means of its cell, weighted by its number of nights.
_TEMPERATURES_CTE = """
temperatures AS (
    SELECT id, min(nights) AS days,
           sum(nights * c) / sum(nights) FILTER (c IS NOT NULL) AS avg_tmpr_c,
           sum(nights * f) / sum(nights) FILTER (f IS NOT NULL) AS avg_tmpr_f
    FROM pairs LEFT JOIN means ON pairs.Geohash = means.geohash
    WHERE nights > 0 GROUP BY id)"""

_NIGHT_TEMPERATURES_CTE = """
temperatures AS (
    SELECT id, min(nights) AS days, avg(avg_tmpr_c) AS avg_tmpr_c
    FROM (SELECT *, srch_ci + unnest(range(nights))::INTEGER AS night FROM pairs WHERE nights > 0) n
    LEFT JOIN daily ON n.Geohash = daily.geohash AND night = wthr_date
    GROUP BY id)"""


def _build_warm_stays_cte(threshold_c: float) -> str:
    return f"""
stays AS (
    SELECT pairs.*, days, avg_tmpr_c, {stay_type_sql("days")} AS stayType
    FROM pairs JOIN temperatures USING (id) WHERE avg_tmpr_c > {threshold_c})"""


# Requires the `stays` CTE. Defines counts in long and wide format, and the top stay types per name.
STAY_COUNTS_CTES = f"""
by_type AS (
    SELECT Name, stayType, count(*) AS count, bool_or(with_children) AS with_children
    FROM stays GROUP BY Name, stayType),
by_name AS (
    SELECT Name, bool_or(with_children) AS with_children, {TYPE_COUNT_COLUMNS} FROM stays GROUP BY Name),
leaders AS (
    SELECT Name, count, stayType FROM by_type
    QUALIFY rank() OVER (PARTITION BY Name ORDER BY count DESC) = 1)"""

STAY_REPORT_SELECT = """
SELECT by_name.Name AS name, by_name.* EXCLUDE (Name), stayType AS most_popular_stay_type
FROM by_name JOIN leaders ON by_name.Name = leaders.Name"""

WITH_TEMPERATURES = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}, {WEATHER_CTE}, {_BOOKING_LISTINGS_CTE}, {FILE_CELL_MEANS_CTE}, {_TEMPERATURES_CTE}"""

_WITH_COUNTS = f"{WITH_TEMPERATURES}, {_build_warm_stays_cte(0)}, {STAY_COUNTS_CTES}"

STAY_STATISTICS = f"{_WITH_COUNTS} {STAY_REPORT_SELECT}"

EXPORT_STAY_STATISTICS = STAY_STATISTICS

STAY_STATISTICS_FROM_TOPIC = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}, {WEATHER_MESSAGES_CTE}, {_BOOKING_LISTINGS_CTE}, {_TOPIC_CELL_MEANS_CTE}, {_TEMPERATURES_CTE},
{_build_warm_stays_cte(0)}, {STAY_COUNTS_CTES} {STAY_REPORT_SELECT}"""

CLEANED_STAY_STATISTICS = f"""
WITH {REPAIRED_CTE}, {IDLE_CTE}, {LISTINGS_CTE}, {CLEANED_CTE}, {WEATHER_CTE}, pairs AS (SELECT * FROM cleaned),
{FILE_CELL_MEANS_CTE}, {_TEMPERATURES_CTE}, {_build_warm_stays_cte(0)}, {STAY_COUNTS_CTES} {STAY_REPORT_SELECT}"""

STAY_STATISTICS_BY_NIGHT_WEATHER = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}, {WEATHER_CTE}, {_BOOKING_LISTINGS_CTE}, {_NIGHT_TEMPERATURES_CTE}, {_build_warm_stays_cte(1e-9)},
{STAY_COUNTS_CTES} {STAY_REPORT_SELECT}"""

STAY_STATISTICS_WITH_NEAREST_SITE = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}, {WEATHER_CTE}, {FILE_CELL_MEANS_CTE},
{nearest_site_cte("listings", "msg_partition, msg_offset")},
pairs AS (
    SELECT repaired.*, Name,
           CASE WHEN Geohash IN (SELECT geohash FROM means WHERE c IS NOT NULL) THEN Geohash
                ELSE site_cell END AS Geohash
    FROM repaired JOIN listings USING (hotel_id)
    LEFT JOIN nearest USING (msg_partition, msg_offset)),
{_TEMPERATURES_CTE}, {_build_warm_stays_cte(0)}, {STAY_COUNTS_CTES} {STAY_REPORT_SELECT}"""

STAY_TYPE_COUNTS = f"""{_WITH_COUNTS}
SELECT *, max(count) OVER (PARTITION BY Name) AS max_stay_count,
       bool_or(with_children) OVER (PARTITION BY Name) AS any_children
FROM by_type"""

STAY_COUNTS_BY_NAME = f"{_WITH_COUNTS} SELECT * FROM by_name"

MOST_POPULAR_STAY_TYPES = f"{_WITH_COUNTS} SELECT * FROM leaders"

WARM_STAYS = f"""{WITH_TEMPERATURES}, {_build_warm_stays_cte(0)}
SELECT id, hotel_id, Name, srch_ci, srch_co, days, avg_tmpr_c, stayType, with_children FROM stays"""

BOOKING_TEMPERATURES = f"{WITH_TEMPERATURES} SELECT * FROM temperatures"

WARM_BOOKING_TEMPERATURES = f"{BOOKING_TEMPERATURES} WHERE avg_tmpr_c > 0"

BOOKING_CELL_WEATHER = f"""{WITH_TEMPERATURES}
SELECT id, hotel_id, pairs.Geohash, nights AS days, coalesce(weather_days, 0) AS weather_days,
       avg_tmpr_c
FROM pairs
LEFT JOIN (SELECT geohash, count(c) AS weather_days, avg(c) AS avg_tmpr_c FROM means
           GROUP BY geohash) cells ON pairs.Geohash = cells.geohash
WHERE nights > 0"""

EXPAND_STAY_NIGHTS = f"""
WITH {REPAIRED_CTE}
SELECT id, hotel_id, nights AS days, night_offset, srch_ci + night_offset AS stayedDay
FROM (SELECT *, unnest(range(nights))::INTEGER AS night_offset FROM repaired WHERE nights > 0)"""

BOOKING_NIGHT_OFFSETS = f"""
WITH {REPAIRED_CTE}
SELECT id, nights AS days, coalesce(array_to_string(range(nights), ','), '') AS night_offsets
FROM repaired"""

BOOKING_STAY_TYPES = f"""
WITH {REPAIRED_CTE}
SELECT id, hotel_id, nights AS days, {stay_type_sql("nights")} AS stayType FROM repaired"""

BOOKING_CHILDREN_FLAGS = f"""
WITH {REPAIRED_CTE}
SELECT id, srch_children_cnt, with_children FROM repaired"""
