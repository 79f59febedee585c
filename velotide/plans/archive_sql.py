"""The archive jobs stated in plain SQL (DuckDB dialect), over tables
registered as views under their own names.

They restate what the DataFrame jobs in `archive` return, row for row, and
serve as independent checks of them.  Times are UTC.
"""

# Distinct rows of snapshots in which no bike has two different rows.
ACCEPTED_SIGHTINGS_CTE = """
dist AS (SELECT DISTINCT * FROM bike_sightings),
key_versions AS (
  SELECT feed_id, system_update_time, system_id, bike_id, count(*) AS n_versions
  FROM dist GROUP BY feed_id, system_update_time, system_id, bike_id),
conflicted AS (
  SELECT DISTINCT feed_id, system_update_time FROM key_versions WHERE n_versions > 1),
accepted AS (
  SELECT d.* FROM dist d
  WHERE NOT EXISTS (SELECT 1 FROM conflicted c
                    WHERE c.feed_id = d.feed_id AND c.system_update_time = d.system_update_time))
"""

# History over an accepted-observation relation {src}; every CTE name gets
# the prefix {p}: the timeline, the per-bike sequence, spells, trips and state.
HISTORY_TEMPLATE = """
{p}timeline AS (
  SELECT feed_id, system_update_time,
         lead(system_update_time) OVER (PARTITION BY feed_id ORDER BY system_update_time) AS next_time,
         n_bikes
  FROM (SELECT feed_id, system_update_time, count(*) AS n_bikes
        FROM {src} GROUP BY feed_id, system_update_time) s),
{p}seq AS (
  SELECT a.*, t.next_time,
    lead(a.system_update_time) OVER w AS next_seen,
    lead(a.last_reported) OVER w AS next_reported,
    lead(a.lat) OVER w AS next_lat,
    lead(a.lon) OVER w AS next_lon,
    lag(a.last_reported) OVER w AS prev_reported,
    lag(t.next_time) OVER w AS prev_next_time
  FROM {src} a JOIN {p}timeline t USING (feed_id, system_update_time)
  WINDOW w AS (PARTITION BY a.feed_id, a.system_id, a.bike_id ORDER BY a.system_update_time)),
{p}spelled AS (
  SELECT *, sum(CASE WHEN prev_next_time IS NULL OR prev_next_time <> system_update_time
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY feed_id, system_id, bike_id ORDER BY system_update_time
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell_id
  FROM {p}seq),
{p}trips AS (
  SELECT feed_id, system_id, bike_id, last_reported AS start_time, next_reported AS end_time,
         lat AS start_lat, lon AS start_lon, next_lat AS end_lat, next_lon AS end_lon,
         pricing_plan_id
  FROM {p}seq
  WHERE next_time IS NOT NULL AND (next_seen IS NULL OR next_seen <> next_time)),
{p}spell_min AS (
  SELECT feed_id, system_id, bike_id, spell_id, min(last_reported) AS spell_min_reported
  FROM {p}spelled GROUP BY feed_id, system_id, bike_id, spell_id),
{p}state AS (
  SELECT s.feed_id, s.system_id, s.bike_id, s.lat, s.lon, s.is_reserved, s.is_disabled,
         s.vehicle_type_id, s.last_reported, s.current_range_meters, s.station_id,
         s.pricing_plan_id, s.rental_uri_android, s.rental_uri_ios,
         s.next_time IS NULL AS is_free,
         CASE WHEN s.next_time IS NULL THEN m.spell_min_reported END AS free_state_start
  FROM {p}spelled s JOIN {p}spell_min m USING (feed_id, system_id, bike_id, spell_id)
  WHERE s.next_seen IS NULL)
"""

# Accepted snapshots with the feed's next accepted snapshot time, and the
# per-bike history over the whole archive.
SEQUENCE_CTE = ACCEPTED_SIGHTINGS_CTE + "," + HISTORY_TEMPLATE.format(p="", src="accepted")
TIMELINE_CTE = SEQUENCE_CTE

# The archive split at each feed's last accepted snapshot: `snap` holds its
# observations, the prior_ relations are the history without it.
PRIOR_CTE = SEQUENCE_CTE + """,
last_snap AS (SELECT feed_id, max(system_update_time) AS t FROM accepted GROUP BY feed_id),
prior_accepted AS (SELECT a.* FROM accepted a JOIN last_snap l USING (feed_id)
                   WHERE a.system_update_time < l.t),
snap AS (SELECT a.* FROM accepted a JOIN last_snap l USING (feed_id)
         WHERE a.system_update_time = l.t),
""" + HISTORY_TEMPLATE.format(p="prior_", src="prior_accepted")

ACCEPTED_SIGHTINGS_SQL = "WITH " + ACCEPTED_SIGHTINGS_CTE + "SELECT * FROM accepted"

DUPLICATE_SIGHTING_KEYS_SQL = """
SELECT feed_id, system_update_time, system_id, bike_id,
       sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM (SELECT feed_id, system_update_time, system_id, bike_id, lat, lon, is_reserved,
             is_disabled, vehicle_type_id, last_reported, current_range_meters, station_id,
             pricing_plan_id, rental_uri_android, rental_uri_ios, count(*) AS n
      FROM bike_sightings GROUP BY ALL) v
GROUP BY feed_id, system_update_time, system_id, bike_id
HAVING sum(n) > 1
"""

SNAPSHOT_TIMELINE_SQL = ("WITH " + TIMELINE_CTE +
                         "SELECT feed_id, system_update_time, next_time, n_bikes::BIGINT AS n_bikes "
                         "FROM timeline")

TRIPS_FROM_HISTORY_SQL = "WITH " + SEQUENCE_CTE + "SELECT * FROM trips"

FLEET_STATE_FROM_HISTORY_SQL = "WITH " + SEQUENCE_CTE + "SELECT * FROM state"

BIKE_PRESENCE_SPELLS_SQL = "WITH " + SEQUENCE_CTE + """
SELECT feed_id, system_id, bike_id, min(system_update_time) AS first_seen,
       max(system_update_time) AS last_seen, count(*)::BIGINT AS n_snapshots,
       min(last_reported) AS min_last_reported,
       bool_or(next_seen IS NULL AND next_time IS NULL) AS open
FROM spelled GROUP BY feed_id, system_id, bike_id, spell_id
"""


def km_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The great-circle km expression in SQL, over four column expressions."""
    a1, b1, a2, b2 = (f"CAST({x} AS DOUBLE)" for x in (lat1, lon1, lat2, lon2))
    cos = (f"(sin(pi() * {a1} / 180.0) * sin(pi() * {a2} / 180.0) + "
           f"cos(pi() * {a1} / 180.0) * cos(pi() * {a2} / 180.0) * cos(pi() * ({b1} - {b2}) / 180.0))")
    clamped = f"(CASE WHEN {cos} > 1.0 THEN 1.0 WHEN {cos} < -1.0 THEN -1.0 ELSE {cos} END)"
    return (f"(CASE WHEN {a1} = {a2} AND {b1} = {b2} THEN 0.0 "
            f"ELSE acos({clamped}) * 180.0 / pi() * 60.0 * 1.1515 * 1.609344 END)")


def seconds_sql(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"


def duration_text_sql(secs: str) -> str:
    days = f"CAST(floor({secs} / 86400.0) AS BIGINT)"
    rest = f"({secs} - 86400 * {days})"
    clock = (f"printf('%d:%02d:%02d', CAST(floor({rest} / 3600.0) AS BIGINT), "
             f"CAST(floor(({rest} % 3600) / 60.0) AS BIGINT), CAST({rest} % 60 AS BIGINT))")
    return (f"(CASE WHEN {secs} IS NULL THEN NULL WHEN {days} = 0 THEN {clock} "
            f"ELSE printf('%d %s, ', {days}, CASE WHEN abs({days}) = 1 THEN 'day' ELSE 'days' END) "
            f"|| {clock} END)")


TRIP_KM = km_sql("start_lat", "start_lon", "end_lat", "end_lon")
ARCHIVE_NOW_SQL = "TIMESTAMPTZ '2026-12-07 00:00:00+00'"
POINT = ("48.731243", "2.171251")

STATE_AS_OF_SQL = FLEET_STATE_FROM_HISTORY_SQL.replace(
    "dist AS (SELECT DISTINCT * FROM bike_sightings)",
    "dist AS (SELECT DISTINCT * FROM bike_sightings "
    "WHERE system_update_time <= TIMESTAMPTZ '2026-12-04 12:00:00+00')")

PENDING_SIGHTINGS_SQL = ("WITH " + ACCEPTED_SIGHTINGS_CTE +
                         "SELECT * FROM accepted "
                         "WHERE system_update_time > TIMESTAMPTZ '2026-12-06 00:00:00+00'")

SNAPSHOT_SLICE_SQL = "WITH " + TIMELINE_CTE + """
SELECT a.* FROM accepted a
WHERE a.feed_id = (SELECT min(feed_id) FROM bike_sightings)
  AND a.system_update_time = (SELECT max(system_update_time) FROM timeline
                              WHERE feed_id = (SELECT min(feed_id) FROM bike_sightings))
"""

GREAT_CIRCLE_DISTANCE_SQL = ("WITH " + SEQUENCE_CTE +
                             f"SELECT feed_id, system_id, bike_id, start_time, end_time, "
                             f"{TRIP_KM} AS distance_km FROM trips")

DISTANCE_UNITS_SQL = "WITH " + SEQUENCE_CTE + f"""
SELECT feed_id, system_id, bike_id, start_time,
       {TRIP_KM} AS km, {TRIP_KM} / 1.609344 * 0.8684 AS nm, {TRIP_KM} / 1.609344 AS mi
FROM trips WHERE end_time IS NOT NULL
"""

TRIP_METRICS_SQL = "WITH " + SEQUENCE_CTE + f"""
SELECT *, {TRIP_KM} AS distance_km, {seconds_sql('start_time', 'end_time')} AS duration_seconds,
       {duration_text_sql(seconds_sql('start_time', 'end_time'))} AS duration_text
FROM trips
"""

_WINDOW_TRIPS = ("window_trips AS (SELECT * FROM trips WHERE end_time IS NOT NULL AND "
                 f"start_time > {ARCHIVE_NOW_SQL} - INTERVAL 24 HOUR)")

CLOSED_TRIPS_IN_WINDOW_SQL = "WITH " + SEQUENCE_CTE + ", " + _WINDOW_TRIPS + " SELECT * FROM window_trips"

USAGE_BY_BIKE_SQL = "WITH " + SEQUENCE_CTE + ", " + _WINDOW_TRIPS + f""",
by_bike AS (
  SELECT system_id, bike_id, sum({TRIP_KM}) AS total_distance,
         sum({seconds_sql('start_time', 'end_time')})::BIGINT AS total_seconds,
         count(*)::BIGINT AS total_trip_count
  FROM window_trips GROUP BY system_id, bike_id)
SELECT system_id, bike_id, total_distance, total_seconds,
       {duration_text_sql('total_seconds')} AS total_time, total_trip_count
FROM by_bike ORDER BY total_distance DESC, system_id, bike_id
"""

USAGE_TOTAL_SQL = "WITH " + SEQUENCE_CTE + ", " + _WINDOW_TRIPS + f""",
tot AS (
  SELECT sum({TRIP_KM}) AS total_distance,
         sum({seconds_sql('start_time', 'end_time')})::BIGINT AS total_seconds,
         count(*)::BIGINT AS total_trip_count
  FROM window_trips)
SELECT total_distance, total_seconds, {duration_text_sql('total_seconds')} AS total_time,
       total_trip_count FROM tot
"""

_AVAILABLE = "is_free AND NOT is_reserved AND NOT is_disabled"

AVAILABLE_BIKES_SQL = "WITH " + SEQUENCE_CTE + f"SELECT * FROM state WHERE {_AVAILABLE}"

RECENTLY_FREED_BIKES_SQL = ("WITH " + SEQUENCE_CTE + "SELECT * FROM state WHERE free_state_start > "
                            f"{ARCHIVE_NOW_SQL} - INTERVAL 1440 MINUTE")

_STATE_DISTANCE = km_sql(POINT[0], POINT[1], "lat", "lon") + " * 1000.0"

BIKES_WITHIN_RADIUS_SQL = "WITH " + SEQUENCE_CTE + f"""
SELECT * FROM (SELECT *, {_STATE_DISTANCE} AS distance FROM state) s WHERE distance < 500000
"""

NEARBY_FREE_BIKES_SQL = "WITH " + SEQUENCE_CTE + f"""
SELECT feed_id, system_id, bike_id, lat, lon, vehicle_type_id, current_range_meters, distance,
       free_state_start
FROM (SELECT *, {_STATE_DISTANCE} AS distance FROM state) s
WHERE {_AVAILABLE} AND free_state_start > {ARCHIVE_NOW_SQL} - INTERVAL 1440 MINUTE
  AND distance < 500000
ORDER BY distance, system_id, bike_id, feed_id
"""

FLEET_AVAILABILITY_SERIES_SQL = "WITH " + ACCEPTED_SIGHTINGS_CTE + """
SELECT feed_id, system_update_time, count(*)::BIGINT AS n_listed,
       count(*) FILTER (WHERE NOT is_reserved AND NOT is_disabled)::BIGINT AS n_available,
       count(*) FILTER (WHERE is_reserved)::BIGINT AS n_reserved,
       count(*) FILTER (WHERE is_disabled)::BIGINT AS n_disabled
FROM accepted GROUP BY feed_id, system_update_time
"""

STATION_OCCUPANCY_SQL = "WITH " + ACCEPTED_SIGHTINGS_CTE + """
SELECT feed_id, system_update_time, station_id, count(*)::BIGINT AS n_bikes,
       count(*) FILTER (WHERE NOT is_reserved AND NOT is_disabled)::BIGINT AS n_available
FROM accepted WHERE station_id IS NOT NULL GROUP BY feed_id, system_update_time, station_id
"""

HOURLY_TRIP_FLOW_SQL = "WITH " + SEQUENCE_CTE + f""",
ev AS (
  SELECT feed_id, date_trunc('hour', start_time) AS hour, 1 AS s, 0 AS e, {TRIP_KM} AS km FROM trips
  UNION ALL
  SELECT feed_id, date_trunc('hour', end_time), 0, 1, NULL FROM trips WHERE end_time IS NOT NULL)
SELECT feed_id, hour, sum(s)::BIGINT AS n_started, sum(e)::BIGINT AS n_ended, sum(km) AS km_started
FROM ev GROUP BY feed_id, hour
"""

DAILY_USAGE_BY_BIKE_SQL = "WITH " + SEQUENCE_CTE + f"""
SELECT feed_id, system_id, bike_id, CAST(start_time AS DATE) AS day, count(*)::BIGINT AS n_trips,
       sum({TRIP_KM}) AS total_km,
       sum({seconds_sql('start_time', 'end_time')})::BIGINT AS total_seconds
FROM trips WHERE end_time IS NOT NULL GROUP BY ALL
"""

LONG_IDLE_BIKES_SQL = "WITH " + SEQUENCE_CTE + f"""
SELECT feed_id, system_id, bike_id, lat, lon, free_state_start,
       {seconds_sql('free_state_start', ARCHIVE_NOW_SQL)} AS idle_seconds
FROM state WHERE is_free AND free_state_start <= {ARCHIVE_NOW_SQL} - INTERVAL 24 HOUR
"""

OVERDUE_OPEN_TRIPS_SQL = "WITH " + SEQUENCE_CTE + f"""
SELECT *, {seconds_sql('start_time', ARCHIVE_NOW_SQL)} AS away_seconds
FROM trips WHERE end_time IS NULL AND start_time <= {ARCHIVE_NOW_SQL} - INTERVAL 12 HOUR
"""

ORIGIN_DESTINATION_GRID_SQL = "WITH " + SEQUENCE_CTE + f"""
SELECT feed_id,
       CAST(floor(CAST(start_lat AS DOUBLE) * 100) AS INTEGER) AS from_lat_cell,
       CAST(floor(CAST(start_lon AS DOUBLE) * 100) AS INTEGER) AS from_lon_cell,
       CAST(floor(CAST(end_lat AS DOUBLE) * 100) AS INTEGER) AS to_lat_cell,
       CAST(floor(CAST(end_lon AS DOUBLE) * 100) AS INTEGER) AS to_lon_cell,
       count(*)::BIGINT AS n_trips, sum({TRIP_KM}) AS total_km
FROM trips WHERE end_time IS NOT NULL GROUP BY ALL
"""

RIDDEN_DISTANCE_BY_BIKE_SQL = "WITH " + SEQUENCE_CTE + f""",
ranged AS (
  SELECT *, lead(current_range_meters) OVER (PARTITION BY feed_id, system_id, bike_id ORDER BY system_update_time) AS r1
  FROM seq),
ridden AS (
  SELECT feed_id, system_id, bike_id, current_range_meters > r1 AND r1 > 0 AS measured,
         (current_range_meters - r1) / 1000.0 AS lost, {TRIP_KM} AS km
  FROM (SELECT *, lat AS start_lat, lon AS start_lon, next_lat AS end_lat, next_lon AS end_lon FROM ranged
        WHERE next_time IS NOT NULL AND next_seen <> next_time) x),
detours AS (
  SELECT feed_id, CASE WHEN coalesce(sum(km) FILTER (measured), 0) = 0 THEN 1
                       ELSE sum(lost) FILTER (measured) / sum(km) FILTER (measured) END AS detour
  FROM ridden GROUP BY feed_id)
SELECT feed_id, system_id, bike_id, count(*) AS n_trips, count(*) FILTER (measured) AS n_measured, sum(km) AS straight_km,
       sum(CASE WHEN measured THEN lost ELSE km * detour END) AS ridden_km
FROM ridden JOIN detours USING (feed_id) GROUP BY ALL
"""

STOCKOUTS_BY_CELL_SQL = "WITH " + SEQUENCE_CTE + """,
placed AS (
  SELECT *, CAST(floor(CAST(lat AS DOUBLE) * 100) AS INTEGER) AS lat_cell,
         CAST(floor(CAST(lon AS DOUBLE) * 100) AS INTEGER) AS lon_cell FROM seq),
stands AS (
  SELECT feed_id, system_update_time, hour(system_update_time) AS h,
         CAST(epoch(next_time) - epoch(system_update_time) AS BIGINT) AS s FROM timeline WHERE next_time IS NOT NULL),
totals AS (SELECT feed_id, h, sum(s) AS s FROM stands GROUP BY ALL),
stocked AS (
  SELECT feed_id, lat_cell, lon_cell, h, sum(s) AS s
  FROM (SELECT DISTINCT feed_id, lat_cell, lon_cell, system_update_time FROM placed WHERE NOT is_reserved AND NOT is_disabled) x
  JOIN stands USING (feed_id, system_update_time) GROUP BY ALL),
left_from AS (
  SELECT feed_id, lat_cell, lon_cell, hour(system_update_time) AS h, count(*) AS n FROM placed
  WHERE next_time IS NOT NULL AND (next_seen IS NULL OR next_seen <> next_time) GROUP BY ALL),
cells AS (SELECT DISTINCT feed_id, lat_cell, lon_cell, CAST(r.h AS BIGINT) AS h FROM placed, range(24) r(h))
SELECT feed_id, lat_cell, lon_cell, CAST(h AS INTEGER) AS hour_of_day, CAST(coalesce(stocked.s, 0) AS BIGINT) AS stocked_seconds,
       CAST(coalesce(totals.s, 0) - coalesce(stocked.s, 0) AS BIGINT) AS empty_seconds, coalesce(n, 0) AS n_departures
FROM cells LEFT JOIN totals USING (feed_id, h) LEFT JOIN stocked USING (feed_id, lat_cell, lon_cell, h)
LEFT JOIN left_from USING (feed_id, lat_cell, lon_cell, h)
"""

LOW_RANGE_AVAILABLE_BIKES_SQL = "WITH " + SEQUENCE_CTE + f"""
SELECT feed_id, system_id, bike_id, lat, lon, vehicle_type_id, current_range_meters, station_id
FROM state WHERE {_AVAILABLE} AND current_range_meters > 0 AND current_range_meters < 5000
"""

CLOCK_REGRESSIONS_SQL = "WITH " + SEQUENCE_CTE + f"""
SELECT feed_id, system_id, bike_id, system_update_time, prev_reported AS previous_reported,
       last_reported, {seconds_sql('last_reported', 'prev_reported')} AS back_seconds
FROM seq WHERE last_reported < prev_reported
"""

TOP_BIKES_BY_DISTANCE_SQL = "WITH " + SEQUENCE_CTE + f""",
per_bike AS (
  SELECT system_id, bike_id, sum({TRIP_KM}) AS total_km, count(*)::BIGINT AS n_trips
  FROM trips WHERE end_time IS NOT NULL GROUP BY system_id, bike_id)
SELECT CAST(row_number() OVER (ORDER BY total_km DESC, system_id, bike_id) AS INTEGER) AS rank,
       system_id, bike_id, total_km, n_trips
FROM per_bike ORDER BY rank LIMIT 10
"""

BIKE_ID_ROTATION_CHECK_SQL = "WITH " + SEQUENCE_CTE + """,
b AS (SELECT feed_id, count(*)::BIGINT AS n_bikes, count(*) FILTER (WHERE NOT is_free)::BIGINT AS n_open
      FROM state GROUP BY feed_id),
c AS (SELECT feed_id, count(*)::BIGINT AS n_closed_trips FROM trips WHERE end_time IS NOT NULL
      GROUP BY feed_id)
SELECT b.feed_id, n_bikes, n_open, coalesce(n_closed_trips, 0)::BIGINT AS n_closed_trips,
       n_open / n_bikes AS open_share, n_open / n_bikes > 0.5 AS suspect
FROM b LEFT JOIN c USING (feed_id)
"""

SIGHTING_QUALITY_REPORT_SQL = "WITH " + ACCEPTED_SIGHTINGS_CTE + """,
r AS (SELECT feed_id, count(*)::BIGINT AS n_rows,
             count(*) FILTER (WHERE rental_uri_android = '')::BIGINT AS n_empty_android,
             count(*) FILTER (WHERE rental_uri_ios = '')::BIGINT AS n_empty_ios,
             count(*) FILTER (WHERE station_id IS NULL)::BIGINT AS n_no_station
      FROM bike_sightings GROUP BY feed_id),
d AS (SELECT feed_id, count(*) AS n_distinct FROM dist GROUP BY feed_id),
c AS (SELECT s.feed_id, count(c.feed_id)::BIGINT AS n_conflict_snapshots
      FROM (SELECT DISTINCT feed_id FROM bike_sightings) s
      LEFT JOIN conflicted c USING (feed_id) GROUP BY s.feed_id)
SELECT feed_id, n_rows, (n_rows - n_distinct)::BIGINT AS n_repeats, n_conflict_snapshots,
       n_empty_android, n_empty_ios, n_no_station
FROM r JOIN d USING (feed_id) JOIN c USING (feed_id)
"""

BIKE_UTILISATION_SQL = "WITH " + TIMELINE_CTE + """,
rem AS (SELECT feed_id, system_update_time AS first_seen,
               count(*) OVER (PARTITION BY feed_id ORDER BY system_update_time DESC) AS n_span
        FROM timeline),
b AS (SELECT feed_id, system_id, bike_id, min(system_update_time) AS first_seen,
             count(*) AS n_listed FROM accepted GROUP BY ALL)
SELECT feed_id, system_id, bike_id, n_span::BIGINT AS n_span, n_listed::BIGINT AS n_listed,
       1.0 - n_listed / n_span AS away_share
FROM b JOIN rem USING (feed_id, first_seen)
"""

SNAPSHOT_TRANSITIONS_SQL = "WITH " + SEQUENCE_CTE + """,
ev AS (
  SELECT feed_id, system_update_time,
         CASE WHEN prev_reported IS NULL THEN 1 ELSE 0 END AS n_new,
         CASE WHEN prev_reported IS NOT NULL AND prev_next_time = system_update_time THEN 1 ELSE 0 END AS n_stayed,
         CASE WHEN prev_reported IS NOT NULL AND prev_next_time <> system_update_time THEN 1 ELSE 0 END AS n_returned,
         0 AS n_departed
  FROM seq
  UNION ALL
  SELECT feed_id, next_time, 0, 0, 0, 1 FROM seq
  WHERE next_time IS NOT NULL AND (next_seen IS NULL OR next_seen <> next_time)),
cnt AS (SELECT feed_id, system_update_time, sum(n_new) AS n_new, sum(n_stayed) AS n_stayed,
               sum(n_returned) AS n_returned, sum(n_departed) AS n_departed
        FROM ev GROUP BY ALL),
later AS (SELECT feed_id, system_update_time FROM (
            SELECT feed_id, system_update_time,
                   lag(system_update_time) OVER (PARTITION BY feed_id ORDER BY system_update_time) AS p
            FROM timeline) t WHERE p IS NOT NULL)
SELECT l.feed_id, l.system_update_time,
       coalesce(n_new, 0)::BIGINT AS n_new, coalesce(n_stayed, 0)::BIGINT AS n_stayed,
       coalesce(n_returned, 0)::BIGINT AS n_returned, coalesce(n_departed, 0)::BIGINT AS n_departed
FROM later l LEFT JOIN cnt USING (feed_id, system_update_time)
"""


RETURNED_BIKES_SQL = "WITH " + PRIOR_CTE + """
SELECT s.* FROM snap s
WHERE EXISTS (SELECT 1 FROM prior_state p WHERE NOT p.is_free AND p.feed_id = s.feed_id
              AND p.system_id = s.system_id AND p.bike_id = s.bike_id)
"""

DEPARTED_BIKES_SQL = "WITH " + PRIOR_CTE + """
SELECT p.* FROM prior_state p
WHERE p.is_free AND NOT EXISTS (SELECT 1 FROM snap s WHERE p.feed_id = s.feed_id
                                AND p.system_id = s.system_id AND p.bike_id = s.bike_id)
"""

CLOSE_RETURNED_TRIPS_SQL = "WITH " + PRIOR_CTE + """
SELECT t.feed_id, t.system_id, t.bike_id, t.start_time, s.last_reported AS end_time,
       t.start_lat, t.start_lon, s.lat AS end_lat, s.lon AS end_lon, t.pricing_plan_id
FROM prior_trips t JOIN snap s USING (feed_id, system_id, bike_id)
JOIN prior_state p USING (feed_id, system_id, bike_id)
WHERE t.end_time IS NULL AND NOT p.is_free
"""

OPEN_DEPARTURE_TRIPS_SQL = "WITH " + PRIOR_CTE + """
SELECT p.feed_id, p.system_id, p.bike_id, p.last_reported AS start_time,
       CAST(NULL AS TIMESTAMPTZ) AS end_time, p.lat AS start_lat, p.lon AS start_lon,
       CAST(NULL AS FLOAT) AS end_lat, CAST(NULL AS FLOAT) AS end_lon, p.pricing_plan_id
FROM prior_state p
WHERE p.is_free AND NOT EXISTS (SELECT 1 FROM snap s WHERE p.feed_id = s.feed_id
                                AND p.system_id = s.system_id AND p.bike_id = s.bike_id)
"""

UPSERT_BIKE_STATE_SQL = "WITH " + PRIOR_CTE + """
SELECT s.feed_id, s.system_id, s.bike_id, s.lat, s.lon, s.is_reserved, s.is_disabled,
       s.vehicle_type_id, s.last_reported, s.current_range_meters, s.station_id,
       s.pricing_plan_id, s.rental_uri_android, s.rental_uri_ios, TRUE AS is_free,
       CASE WHEN p.is_free THEN least(coalesce(p.free_state_start, s.last_reported), s.last_reported)
            ELSE s.last_reported END AS free_state_start
FROM snap s LEFT JOIN prior_state p USING (feed_id, system_id, bike_id)
"""

MARK_ABSENT_BIKES_SQL = "WITH " + PRIOR_CTE + """
SELECT p.feed_id, p.system_id, p.bike_id, p.lat, p.lon, p.is_reserved, p.is_disabled,
       p.vehicle_type_id, p.last_reported, p.current_range_meters, p.station_id,
       p.pricing_plan_id, p.rental_uri_android, p.rental_uri_ios, FALSE AS is_free,
       CAST(NULL AS TIMESTAMPTZ) AS free_state_start
FROM prior_state p
WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE p.feed_id = s.feed_id
                  AND p.system_id = s.system_id AND p.bike_id = s.bike_id)
"""

APPLY_SNAPSHOT_SQL = ("WITH " + PRIOR_CTE + "SELECT * FROM (" +
                      UPSERT_BIKE_STATE_SQL.split("WITH " + PRIOR_CTE)[1] + " UNION ALL " +
                      MARK_ABSENT_BIKES_SQL.split("WITH " + PRIOR_CTE)[1] + ") u")

LATEST_TRIP_PER_BIKE_SQL = "WITH " + SEQUENCE_CTE + """
SELECT feed_id, system_id, bike_id, start_time, end_time, start_lat, start_lon, end_lat, end_lon,
       pricing_plan_id
FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, system_id, bike_id
                                   ORDER BY start_time DESC, end_time IS NULL DESC,
                                            end_time DESC) AS rn
      FROM trips) t WHERE rn = 1
"""
