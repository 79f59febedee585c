"""The request jobs stated in plain SQL (DuckDB dialect) over api_requests
and bike_sightings, as independent checks of `requests`."""

from velotide.functions.params import FLOAT_TEXT, INT_TEXT
from velotide.plans.archive_sql import SEQUENCE_CTE, TRIP_KM, duration_text_sql, km_sql, seconds_sql


def _decode(x: str) -> str:
    return f"url_decode(replace({x}, '+', ' '))"


def _first(name: str) -> str:
    return f"list_filter(pairs, lambda x: x.name = '{name}')[1].value"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _float(name: str, default: str) -> str:
    v = _strip(_first(name))
    return (f"coalesce(CASE WHEN regexp_full_match({v}, '{FLOAT_TEXT}') "
            f"THEN TRY_CAST(replace({v}, '_', '') AS DOUBLE) END, {default})")


def _int(name: str, default: str) -> str:
    v = _strip(_first(name))
    return (f"coalesce(CASE WHEN regexp_full_match({v}, '{INT_TEXT}') "
            f"THEN TRY_CAST(replace({v}, '_', '') AS BIGINT) END, {default})")


PARSED_REQUESTS_CTE = f"""
req_parts AS (
  SELECT request_id, endpoint, received_at,
         list_transform(list_filter(string_split(query, '&'), lambda p: p <> ''),
           lambda p: {{'name': {_decode("split_part(p, '=', 1)")},
                 'value': CASE WHEN strpos(p, '=') > 0
                               THEN {_decode("substr(p, strpos(p, '=') + 1)")} ELSE '' END}}) AS pairs
  FROM api_requests),
parsed_requests AS (
  SELECT request_id, endpoint,
    CASE WHEN endpoint = '/api/free_bikes' THEN {_float('lat', '48.731243')} END AS lat,
    CASE WHEN endpoint = '/api/free_bikes' THEN {_float('lon', '2.171251')} END AS lon,
    CASE WHEN endpoint = '/api/free_bikes' THEN {_float('free_since', '1440.0')} END AS free_since,
    CASE WHEN endpoint = '/api/free_bikes' THEN {_int('max_distance', '500000')} END AS max_distance,
    CASE WHEN endpoint = '/api/bikes_statistics' THEN {_float('hour_window', '24.0')} END AS hour_window,
    received_at
  FROM req_parts)
"""

PARSE_REQUEST_PARAMETERS_SQL = ("WITH " + PARSED_REQUESTS_CTE +
                                "SELECT request_id, endpoint, lat, lon, free_since, max_distance, "
                                "hour_window FROM parsed_requests")

SEARCH_REPLAY_CTE = SEQUENCE_CTE + "," + PARSED_REQUESTS_CTE + """,
cand AS (
  SELECT feed_id, system_update_time, system_id, bike_id, lat, lon, vehicle_type_id,
         current_range_meters, is_reserved, is_disabled,
         min(last_reported) OVER (PARTITION BY feed_id, system_id, bike_id, spell_id
                                  ORDER BY system_update_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS free_state_start
  FROM spelled),
req AS (
  SELECT * FROM parsed_requests
  WHERE endpoint = '/api/free_bikes' AND received_at < TIMESTAMPTZ '2026-12-07 00:00:00+00'
    AND NOT isnan(lat) AND NOT isnan(lon) AND NOT isnan(free_since)
    AND isfinite(lat) AND isfinite(lon)),
as_of AS (
  SELECT r.request_id, t.feed_id, max(t.system_update_time) AS t
  FROM req r JOIN timeline t ON t.system_update_time <= r.received_at
  GROUP BY r.request_id, t.feed_id),
pairs AS (
  SELECT r.request_id, r.received_at, r.free_since, r.max_distance, c.*,
         """ + km_sql("r.lat", "r.lon", "c.lat", "c.lon") + """ * 1000.0 AS distance
  FROM req r JOIN as_of a USING (request_id)
  JOIN cand c ON c.feed_id = a.feed_id AND c.system_update_time = a.t),
answers AS (
  SELECT request_id, feed_id, system_id, bike_id, lat, lon, vehicle_type_id, current_range_meters,
         distance, free_state_start
  FROM pairs
  WHERE NOT is_reserved AND NOT is_disabled AND distance < max_distance
    AND free_state_start > received_at - to_microseconds(
        CAST(greatest(least(free_since * 60000000, 1e17), -1e17) AS BIGINT)))
"""

ANSWER_SEARCH_REQUESTS_SQL = "WITH " + SEARCH_REPLAY_CTE + "SELECT * FROM answers"

NEAREST_FREE_BIKES_TOP_K_SQL = "WITH " + SEARCH_REPLAY_CTE + """
SELECT request_id, CAST(rank AS INTEGER) AS rank, feed_id, system_id, bike_id, lat, lon,
       vehicle_type_id, current_range_meters, distance, free_state_start
FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                   ORDER BY distance, system_id, bike_id, feed_id) AS rank
      FROM answers) a
WHERE rank <= 5
"""

ANSWER_STATISTICS_REQUESTS_SQL = "WITH " + SEQUENCE_CTE + "," + PARSED_REQUESTS_CTE + """,
req AS (
  SELECT request_id, hour_window, received_at FROM parsed_requests
  WHERE endpoint = '/api/bikes_statistics' AND received_at < TIMESTAMPTZ '2026-12-07 00:00:00+00'),
m AS (
  SELECT r.request_id, sum(""" + TRIP_KM + """) AS total_distance,
         sum(""" + seconds_sql("t.start_time", "t.end_time") + """)::BIGINT AS total_seconds,
         count(*) AS n
  FROM req r JOIN trips t ON t.end_time IS NOT NULL AND t.end_time <= r.received_at
   AND NOT isnan(r.hour_window)
   AND t.start_time > r.received_at - to_microseconds(
       CAST(greatest(least(r.hour_window * 3600000000, 1e17), -1e17) AS BIGINT))
  GROUP BY r.request_id)
SELECT r.request_id, total_distance, total_seconds,
       """ + duration_text_sql("total_seconds") + """ AS total_time,
       coalesce(n, 0)::BIGINT AS total_trip_count
FROM req r LEFT JOIN m USING (request_id)
"""

SEARCH_DEMAND_GAPS_SQL = "WITH " + SEARCH_REPLAY_CTE + """,
nearest AS (SELECT request_id, min(distance) AS nearest FROM answers GROUP BY request_id)
SELECT CAST(floor(lat * 100) AS INTEGER) AS lat_cell, CAST(floor(lon * 100) AS INTEGER) AS lon_cell,
       count(*) AS n_searches, count(*) - count(nearest) AS n_unserved, avg(nearest) AS mean_nearest
FROM parsed_requests LEFT JOIN nearest USING (request_id)
WHERE endpoint = '/api/free_bikes' AND received_at < TIMESTAMPTZ '2026-12-07 00:00:00+00'
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY ALL
"""
