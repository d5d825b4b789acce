"""DuckDB SQL for the plans in `hotels`."""

from stayweave.plans.common_sql import (
    IDLE_CTE,
    LISTINGS_CTE,
    REPAIRED_CTE,
    TYPE_COUNT_COLUMNS,
    distance_km,
    stay_type_sql,
    is_usable_point_sql,
)

_WITH_OCCUPANCY = f"""
WITH {REPAIRED_CTE},
occupancy AS (
    SELECT hotel_id, night, count(*) AS stays, count(*) FILTER (night = srch_ci) AS arrivals,
           sum(coalesce(srch_rm_cnt, 0))::BIGINT AS rooms
    FROM (SELECT *, srch_ci + unnest(range(nights))::INTEGER AS night FROM repaired
          WHERE hotel_id IS NOT NULL AND nights > 0)
    GROUP BY hotel_id, night)"""


def _connected_components_sql(column_prefix: str) -> str:
    """Build SQL that returns the id and size of each hotel's connected component.

    Requires a `links` CTE with edges in both directions and a self-loop for every hotel.
    """
    return f"""
reached(hotel_id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT hotel_id, b FROM reached JOIN links ON a = other)
SELECT hotel_id, min(other) AS {column_prefix}_id, count(*) AS {column_prefix}_size FROM reached GROUP BY hotel_id"""


def _normalise_text_sql(expr: str) -> str:
    case_mapping = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    return f"nullif(translate(trim({expr}, ' '), {case_mapping}), '')"


HOTEL_NIGHTLY_OCCUPANCY = f"{_WITH_OCCUPANCY} SELECT * FROM occupancy"

HOTEL_VACANT_PERIODS = f"""{_WITH_OCCUPANCY}
SELECT hotel_id, night + 1 AS vacant_from,
       lead(night) OVER (PARTITION BY hotel_id ORDER BY night) AS vacant_until,
       (vacant_until - vacant_from)::INTEGER AS nights
FROM occupancy QUALIFY vacant_until > vacant_from"""

HOTEL_SEASONS = f"""
WITH {REPAIRED_CTE}, {IDLE_CTE}
SELECT hotel_id, season, min(srch_ci) AS first_ci, max(srch_ci) AS last_ci, count(*) AS bookings,
       count(*) FILTER (idle_days BETWEEN 3 AND 29) AS gaps
FROM (SELECT *, (count(*) FILTER (idle_days IS NULL OR idle_days >= 30) OVER (
                    PARTITION BY hotel_id ORDER BY srch_ci))::INTEGER AS season
      FROM idle WHERE hotel_id IS NOT NULL AND srch_ci IS NOT NULL)
GROUP BY hotel_id, season"""

HOTEL_STAY_MIX = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE},
stays AS (
    SELECT hotel_id, with_children, Name, {stay_type_sql("nights")} AS stayType
    FROM repaired JOIN hotels USING (hotel_id)),
leaders AS (
    SELECT hotel_id, with_children, stayType FROM stays GROUP BY hotel_id, with_children, stayType
    QUALIFY rank() OVER (PARTITION BY hotel_id, with_children ORDER BY count(*) DESC) = 1)
SELECT *
FROM (SELECT hotel_id, with_children, Name, {TYPE_COUNT_COLUMNS} FROM stays
      GROUP BY hotel_id, with_children, Name)
JOIN (SELECT hotel_id, with_children,
             string_agg(stayType, ',' ORDER BY stayType) AS most_popular_stay_types
      FROM leaders GROUP BY hotel_id, with_children) USING (hotel_id, with_children)"""

BOOKINGS_WITH_HOTEL_AS_OF = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}
SELECT id, b.hotel_id, booked_at, msg_time AS published_at, Name, City, Geohash
FROM (SELECT row_number() OVER () AS booking, * FROM repaired) b
LEFT JOIN listings l ON l.hotel_id = b.hotel_id AND msg_time <= booked_at
QUALIFY row_number() OVER (
    PARTITION BY booking ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1"""

BOOKING_ROLLUP = f"""
WITH {REPAIRED_CTE}, {IDLE_CTE}, {LISTINGS_CTE}
SELECT (3 - grouping(Country) - grouping(City) - grouping(month))::INTEGER AS level,
       Country, City, month, count(*) AS bookings, sum(stayed)::BIGINT AS nights,
       count(DISTINCT user_id) AS guests
FROM (SELECT Country, City, date_trunc('month', srch_ci)::DATE AS month, user_id,
             coalesce(nights, 0) AS stayed
      FROM repaired ANTI JOIN invalid USING (hotel_id) JOIN hotels USING (hotel_id))
GROUP BY ROLLUP (Country, City, month) HAVING count(*) > 0"""

TOP_HOTELS_PER_CITY = f"""
WITH {REPAIRED_CTE}, {LISTINGS_CTE}
SELECT *, rank() OVER (PARTITION BY Country, City, year ORDER BY nights DESC)::INTEGER AS rank
FROM (SELECT hotel_id, year(srch_ci)::INTEGER AS year, Name, Country, City,
             sum(b.nights)::BIGINT AS nights
      FROM repaired b JOIN hotels USING (hotel_id) WHERE b.nights > 0
      GROUP BY hotel_id, year(srch_ci), Name, Country, City)
QUALIFY rank <= 3"""

APPROX_BUSIEST_HOTEL_NAMES = f"""
WITH {LISTINGS_CTE}
SELECT Name, count(*) AS bookings FROM bookings JOIN hotels USING (hotel_id)
WHERE Name IS NOT NULL GROUP BY Name QUALIFY count(*) * 500 >= sum(count(*)) OVER ()"""

RESOLVE_DUPLICATE_HOTELS = f"""
WITH RECURSIVE {LISTINGS_CTE},
clues AS (
    SELECT hotel_id, Geohash, {_normalise_text_sql("Name")} AS name, {_normalise_text_sql("Address")} AS address
    FROM hotels),
links AS (
    SELECT one.hotel_id AS a, other.hotel_id AS b
    FROM clues one JOIN clues other ON one.Geohash = other.Geohash
    WHERE one.name = other.name OR one.address = other.address
    UNION SELECT hotel_id, hotel_id FROM hotels),
{_connected_components_sql("group")}"""

HOTEL_DISTRICTS = f"""
WITH RECURSIVE {LISTINGS_CTE},
located AS (SELECT hotel_id, lat, lng FROM hotels WHERE {is_usable_point_sql("lat", "lng")}),
links AS (
    SELECT one.hotel_id AS a, other.hotel_id AS b
    FROM located one JOIN located other ON other.lat BETWEEN one.lat - 0.01 AND one.lat + 0.01
    WHERE {distance_km("one.lat", "one.lng", "other.lat", "other.lng")} <= 0.5),
{_connected_components_sql("district")}"""

SIMILAR_HOTELS_BY_GUESTS = """
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY hotel_id) AS guests
    FROM (SELECT DISTINCT hotel_id, user_id FROM bookings
          WHERE hotel_id IS NOT NULL AND user_id IS NOT NULL)
    QUALIFY guests >= 5)
SELECT a.hotel_id AS hotel_a, b.hotel_id AS hotel_b, count(*) AS shared_guests,
       count(*) / (a.guests + b.guests - count(*)) AS jaccard
FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.hotel_id < b.hotel_id
GROUP BY a.hotel_id, b.hotel_id, a.guests, b.guests HAVING jaccard >= 0.1"""
