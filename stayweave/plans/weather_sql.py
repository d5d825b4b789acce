"""DuckDB SQL for the plans in `weather` that have exact, deterministic results."""

from stayweave.plans.common_sql import (
    LISTINGS_CTE,
    REPAIRED_CTE,
    WEATHER_CTE,
    cell_column_sql,
    encode_cell_sql,
    cell_row_sql,
    nearest_site_cte,
    snap_to_zero_sql,
    stay_type_sql,
)

_WITH_STAYS = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}, {WEATHER_CTE},
stays AS (
    SELECT row_number() OVER () AS stay, repaired.*, Geohash AS cell
    FROM repaired JOIN hotels USING (hotel_id) WHERE nights > 0),
stay_nights AS (
    SELECT n.*, avg_tmpr_c
    FROM (SELECT *, srch_ci + unnest(range(nights))::INTEGER AS night FROM stays) n
    LEFT JOIN daily ON cell = geohash AND night = wthr_date)"""

DAILY_CELL_WEATHER = f"""
WITH {WEATHER_CTE}
SELECT * EXCLUDE (filed), filed.year, filed.month, filed.day
FROM (SELECT geohash, wthr_date, avg(fahrenheit) AS avg_tmpr_f, avg(celsius) AS avg_tmpr_c,
             first({{'year': year, 'month': month, 'day': day}}
                   ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST) AS filed
      FROM readings GROUP BY geohash, wthr_date)"""

_LINEAR_INTERPOLATION_EXPR = """CASE WHEN a.wthr_date = b.wthr_date THEN a.avg_tmpr_c
    ELSE a.avg_tmpr_c + (b.avg_tmpr_c - a.avg_tmpr_c) * (day - a.wthr_date)
                        / (b.wthr_date - a.wthr_date) END"""

FILL_WEATHER_GAPS = f"""
WITH {WEATHER_CTE},
calendar AS (
    SELECT geohash, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS day
    FROM (SELECT geohash, min(wthr_date) AS first_day, max(wthr_date) AS last_day
          FROM daily GROUP BY geohash))
SELECT c.geohash, day AS wthr_date, {snap_to_zero_sql(_LINEAR_INTERPOLATION_EXPR)} AS avg_tmpr_c,
       a.wthr_date = day AS observed
FROM calendar c
ASOF JOIN daily a ON a.geohash = c.geohash AND a.wthr_date <= day
ASOF JOIN daily b ON b.geohash = c.geohash AND b.wthr_date >= day"""

CELL_TEMPERATURE_ANOMALIES = f"""
WITH {WEATHER_CTE}
SELECT d.geohash, d.wthr_date, {snap_to_zero_sql("d.avg_tmpr_c")} AS avg_tmpr_c,
       count(b.avg_tmpr_c)::INTEGER AS baseline_days, {snap_to_zero_sql("avg(b.avg_tmpr_c)")} AS baseline_c,
       {snap_to_zero_sql("d.avg_tmpr_c - avg(b.avg_tmpr_c)")} AS anomaly_c
FROM daily d
LEFT JOIN daily b
    ON b.geohash = d.geohash AND b.wthr_date BETWEEN d.wthr_date - 30 AND d.wthr_date - 1
GROUP BY d.geohash, d.wthr_date, d.avg_tmpr_c"""

CELL_FROST_SPELLS = f"""
WITH {WEATHER_CTE},
frost AS (SELECT * FROM daily WHERE avg_tmpr_c <= 0),
starts AS (
    SELECT geohash, wthr_date AS first_day FROM frost f
    WHERE NOT EXISTS (
        SELECT 1 FROM frost WHERE geohash = f.geohash AND wthr_date = f.wthr_date - 1))
SELECT f.geohash, first_day, max(wthr_date) AS last_day, count(*)::INTEGER AS days,
       min(avg_tmpr_c) AS lowest_c
FROM frost f ASOF JOIN starts s ON s.geohash = f.geohash AND first_day <= wthr_date
GROUP BY f.geohash, first_day"""

_PROPAGATION_STEP_CTES = ",".join(f"""
cells_{step} AS (
    SELECT * FROM cells_{step - 1}
    UNION ALL
    SELECT x, y, {step}, avg(value)
    FROM (SELECT (x + east + 1024) % 1024 AS x, y + north AS y, value
          FROM cells_{step - 1}, range(-1, 2) e(east), range(-1, 2) n(north)) offers
    ANTI JOIN cells_{step - 1} USING (x, y)
    WHERE y BETWEEN 0 AND 1023 GROUP BY x, y)""" for step in range(1, 9))

SPREAD_CELL_TEMPERATURES = f"""
WITH {LISTINGS_CTE}, {WEATHER_CTE},
positions AS (
    SELECT DISTINCT geohash, {cell_column_sql("lng")} AS x, {cell_row_sql("lat")} AS y
    FROM readings WHERE geohash IS NOT NULL),
cells_0 AS (
    SELECT x, y, 0 AS round_no, avg(avg_tmpr_c) AS value
    FROM daily JOIN positions USING (geohash) GROUP BY x, y),
{_PROPAGATION_STEP_CTES}
SELECT hotel_id, round_no, {snap_to_zero_sql("value")} AS avg_tmpr_c
FROM hotels LEFT JOIN (SELECT *, {encode_cell_sql("x", "y")} AS cell FROM cells_8) ON cell = Geohash"""

NEAREST_WEATHER_SITE = f"""
WITH {LISTINGS_CTE}, {WEATHER_CTE}, {nearest_site_cte("hotels", "hotel_id")}
SELECT hotel_id, site_lat, site_lng, distance_km FROM hotels LEFT JOIN nearest USING (hotel_id)"""

STAY_TEMPERATURE_TREND = f"""{_WITH_STAYS}
SELECT id, hotel_id, srch_ci, nights, count(avg_tmpr_c)::INTEGER AS covered_nights,
       {snap_to_zero_sql("avg(avg_tmpr_c)")} AS mean_c,
       {snap_to_zero_sql("arg_max(avg_tmpr_c, night) - arg_min(avg_tmpr_c, night)")} AS trend_c
FROM stay_nights GROUP BY stay, id, hotel_id, srch_ci, nights"""

HOTEL_WEATHER_COVERAGE = f"""{_WITH_STAYS}
SELECT h.hotel_id, (SELECT count(*) FROM daily d WHERE d.geohash = h.Geohash) AS weather_days,
       count(night) AS nights, count(avg_tmpr_c) AS covered_nights,
       count(avg_tmpr_c) / nullif(count(night), 0) AS coverage
FROM hotels h LEFT JOIN stay_nights n ON n.hotel_id = h.hotel_id
GROUP BY h.hotel_id, h.Geohash"""

STAY_MIX_BY_TEMPERATURE = f"""{_WITH_STAYS}
SELECT TRY_CAST(floor(avg_tmpr_c / 5) * 5 AS INTEGER) AS band_c,
       {stay_type_sql("s.nights")} AS stayType, count(*) AS bookings,
       count(*) FILTER (with_children) AS family_bookings, sum(s.nights)::BIGINT AS nights
FROM stays s LEFT JOIN daily ON cell = geohash AND srch_ci = wthr_date
GROUP BY band_c, stayType"""

CHECK_IN_TEMPERATURE_CORRELATION = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}, {WEATHER_CTE},
days AS (
    SELECT d.geohash, avg_tmpr_c, count(b.hotel_id) AS arrivals
    FROM daily d JOIN hotels h ON h.Geohash = d.geohash
    LEFT JOIN repaired b ON b.hotel_id = h.hotel_id AND srch_ci = wthr_date
    GROUP BY d.geohash, wthr_date, avg_tmpr_c)
SELECT geohash, count(*) AS days, sum(arrivals)::BIGINT AS check_ins,
       CASE WHEN min(arrivals) < max(arrivals) AND min(avg_tmpr_c) < max(avg_tmpr_c)
            THEN {snap_to_zero_sql("corr(arrivals, avg_tmpr_c)")} END AS correlation
FROM days GROUP BY geohash"""
