"""DuckDB reference SQL for the plans in `guests` that have a single exact result."""

from stayweave.plans.common_sql import REPAIRED_CTE, stay_type_sql

BOOKING_LEAD_TIMES = f"""
WITH {REPAIRED_CTE}
SELECT channel, stayType, count(*) AS bookings,
       list(lead ORDER BY lead)[(count(*) + 1) // 2] AS median_days,
       list(lead ORDER BY lead)[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT channel, {stay_type_sql("nights")} AS stayType,
             (srch_ci - booked_at::DATE)::INTEGER AS lead
      FROM repaired WHERE booked_at IS NOT NULL AND nights > 0)
GROUP BY channel, stayType"""

BOOKING_PACE = f"""
WITH {REPAIRED_CTE},
stays AS (
    SELECT date_trunc('month', srch_ci)::DATE AS month, srch_ci - booked_at::DATE AS lead,
           nights AS stayed, sum(nights) OVER (PARTITION BY date_trunc('month', srch_ci)) AS final
    FROM repaired WHERE booked_at IS NOT NULL AND nights > 0)
SELECT month, weeks::INTEGER AS weeks_ahead, count(*) AS bookings, sum(stayed)::BIGINT AS nights,
       sum(stayed) / final AS share
FROM stays JOIN range(27) choices(weeks) ON weeks = 0 OR lead >= 7 * weeks
GROUP BY month, weeks, final"""

OVERLAPPING_GUEST_STAYS = f"""
WITH {REPAIRED_CTE},
stays AS (SELECT DISTINCT user_id, hotel_id, srch_ci, srch_co FROM repaired WHERE nights > 0)
SELECT a.user_id, a.hotel_id, a.srch_ci, a.srch_co, count(*) AS clashes
FROM stays a JOIN stays b
    ON a.user_id = b.user_id AND a.hotel_id <> b.hotel_id
    AND a.srch_ci < b.srch_co AND b.srch_ci < a.srch_co
GROUP BY a.user_id, a.hotel_id, a.srch_ci, a.srch_co"""

GUEST_TRIPS = f"""
WITH {REPAIRED_CTE},
marked AS (
    SELECT *, coalesce(srch_ci > max(srch_co) OVER (
        PARTITION BY user_id ORDER BY srch_ci ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        true) AS opens
    FROM repaired WHERE user_id IS NOT NULL AND nights > 0),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY srch_ci) AS trip FROM marked)
SELECT user_id, min(srch_ci) AS trip_start, max(srch_co) AS trip_end, count(*) AS bookings,
       count(DISTINCT hotel_id) AS hotels
FROM numbered GROUP BY user_id, trip"""

GUEST_COHORTS = f"""
WITH {REPAIRED_CTE},
visits AS (
    SELECT user_id, srch_ci,
           date_trunc('month', min(srch_ci) OVER (PARTITION BY user_id))::DATE AS cohort
    FROM repaired WHERE user_id IS NOT NULL AND srch_ci IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT user_id) AS size FROM visits GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, srch_ci)::INTEGER AS months_since,
       count(DISTINCT user_id) AS guests, count(DISTINCT user_id) / size AS share
FROM visits JOIN sizes USING (cohort) GROUP BY cohort, months_since, size"""

BUILD_BOOKING_FEATURES = f"""
WITH {REPAIRED_CTE},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM repaired),
of_guest AS (
    SELECT own.row_no, count(past.row_no) AS guest_bookings,
           count(DISTINCT past.hotel_id) AS guest_hotels,
           avg(past.nights) FILTER (past.nights > 0) AS guest_mean_nights
    FROM numbered own
    LEFT JOIN numbered past ON past.user_id = own.user_id AND past.booked_at < own.booked_at
    WHERE own.user_id IS NOT NULL AND own.booked_at IS NOT NULL
    GROUP BY own.row_no),
of_hotel AS (
    SELECT own.row_no,
           count(*) FILTER (past.booked_at >= own.booked_at - INTERVAL 720 HOUR) AS recent,
           count(*) FILTER (past.srch_ci <= own.srch_ci AND own.srch_ci < past.srch_co) AS staying
    FROM numbered own
    LEFT JOIN numbered past ON past.hotel_id = own.hotel_id AND past.booked_at < own.booked_at
    WHERE own.hotel_id IS NOT NULL AND own.booked_at IS NOT NULL
    GROUP BY own.row_no)
SELECT id, hotel_id, user_id, booked_at, srch_ci, guest_bookings, guest_hotels, guest_mean_nights,
       recent AS hotel_bookings_30d,
       CASE WHEN srch_ci IS NOT NULL THEN staying END AS hotel_stays_on_books
FROM numbered LEFT JOIN of_guest USING (row_no) LEFT JOIN of_hotel USING (row_no)"""
