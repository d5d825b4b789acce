"""DuckDB reference SQL for the plans in `cleaning`."""

from stayweave.plans.common_sql import (
    BOOKING_COLUMNS,
    HOTEL_COLUMNS,
    IDLE_CTE,
    LISTINGS_CTE,
    REPAIRED_CTE,
    parse_date_sql,
)

# Requires the `idle`, `invalid` and `listings` CTEs.
CLEANED_CTE = f"""
cleaned AS (
    SELECT idle.*, {HOTEL_COLUMNS}
    FROM idle ANTI JOIN invalid USING (hotel_id) JOIN listings USING (hotel_id))"""

_WITH_CLEANED = f"WITH {REPAIRED_CTE}, {IDLE_CTE}, {LISTINGS_CTE}, {CLEANED_CTE}"

CLEAN_BOOKINGS = f"""{_WITH_CLEANED}
SELECT {BOOKING_COLUMNS}, swap_ci_co, pred_ci, idle_days, {HOTEL_COLUMNS}, year FROM cleaned"""

INVALID_HOTEL_REPORT = f"""{_WITH_CLEANED}
SELECT hotel_id, Name, Country, City, Geohash, max_idle_days
FROM invalid JOIN listings USING (hotel_id)"""

WORST_INVALID_HOTELS = f"""{INVALID_HOTEL_REPORT}
ORDER BY max_idle_days DESC, hotel_id,
         Name NULLS FIRST, Country NULLS FIRST, City NULLS FIRST, Geohash NULLS FIRST
LIMIT 20"""

CLEANED_BOOKINGS_BY_NAME = (
    f"{_WITH_CLEANED} SELECT Name, count(*) AS count FROM cleaned GROUP BY Name"
)

CLEANED_BOOKINGS_BY_CITY = (
    f"{_WITH_CLEANED} SELECT City, count(*) AS count FROM cleaned GROUP BY City"
)

PARSE_BOOKING_DATES = (
    f"WITH {REPAIRED_CTE} SELECT id, hotel_id, srch_ci, srch_co FROM parsed"
)

REPAIR_BOOKING_DATES = (
    f"WITH {REPAIRED_CTE} SELECT {BOOKING_COLUMNS}, swap_ci_co FROM repaired"
)

LABEL_BOOKING_YEARS = rf"""
SELECT id, srch_ci,
       coalesce(CASE WHEN regexp_full_match(srch_ci, '\d{{4}}-\d{{1,2}}-\d{{1,2}}')
                     THEN year({parse_date_sql("srch_ci")})::VARCHAR END, 'Unknown') AS year
FROM bookings"""

STORE_BOOKINGS_BY_YEAR = (
    f"WITH {REPAIRED_CTE} SELECT {BOOKING_COLUMNS}, swap_ci_co, year FROM repaired"
)

BOOKING_IDLE_DAYS = f"""
WITH {REPAIRED_CTE}, {IDLE_CTE}
SELECT id, hotel_id, srch_ci, pred_ci, idle_days FROM idle"""

SUSPICIOUS_CHECK_IN_GAPS = f"""
WITH {REPAIRED_CTE}, {IDLE_CTE}
SELECT hotel_id, srch_ci, idle_days FROM idle
WHERE hotel_id IS NOT NULL AND idle_days > 2 AND idle_days < 30"""

INVALID_HOTEL_IDS = (
    f"WITH {REPAIRED_CTE}, {IDLE_CTE} SELECT hotel_id, max_idle_days FROM invalid"
)

BOOKINGS_OF_VALID_HOTELS = f"""
WITH {REPAIRED_CTE}, {IDLE_CTE}
SELECT id, hotel_id, srch_ci, srch_co FROM repaired ANTI JOIN invalid USING (hotel_id)"""

BOOKINGS_WITH_LISTINGS = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}
SELECT id, hotel_id, srch_ci, srch_co, {HOTEL_COLUMNS}
FROM repaired JOIN listings USING (hotel_id)"""
