"""Archive-plus-documents history and the document-stream results, stated in
plain SQL (DuckDB dialect) as independent checks.

Streaming jobs must end where these one-pass statements are: the ingestion
stream at the document observations, document tracking at the history of
those observations, and archive-seeded tracking at the history of the
archive followed by documents newer than each feed's last archive snapshot.
"""

from velotide.plans.archive_sql import (ACCEPTED_SIGHTINGS_CTE, HISTORY_TEMPLATE, POINT,
                                        TRIP_KM, duration_text_sql, km_sql, seconds_sql)
from velotide.plans.feeds_sql import INGEST_FEED_DOCUMENTS_SQL, VERDICTS_CTE

_DOC_SELECT = INGEST_FEED_DOCUMENTS_SQL.split("WITH " + VERDICTS_CTE, 1)[1]


def _doc_obs(judged: str) -> str:
    return _DOC_SELECT.replace("JOIN judged j USING (doc_id) WHERE j.accepted",
                               f"JOIN {judged} j USING (doc_id) WHERE j.accepted")


DOCUMENT_HISTORY_CTE = (VERDICTS_CTE + ",\ndoc_obs AS (" + _doc_obs("judged") + "),\n"
                        + HISTORY_TEMPLATE.format(p="d_", src="doc_obs"))

COMBINED_HISTORY_CTE = (ACCEPTED_SIGHTINGS_CTE + ",\n" + VERDICTS_CTE + """,
arch_last AS (SELECT feed_id, CAST(epoch(max(system_update_time)) AS BIGINT) AS t
              FROM accepted GROUP BY feed_id),
judged_seeded AS (
  SELECT v.*, v.reason IS NULL AND (v.m IS NULL OR v.last_updated > v.m) AS accepted2
  FROM (SELECT j.*, CASE WHEN a.t IS NULL THEN j.mark WHEN j.mark IS NULL THEN a.t
                         ELSE greatest(j.mark, a.t) END AS m
        FROM judged j LEFT JOIN arch_last a USING (feed_id)) v),
doc_obs AS (""" + _doc_obs("judged_seeded").replace("WHERE j.accepted", "WHERE j.accepted2") + """),
combined_obs AS (SELECT * FROM accepted UNION ALL SELECT * FROM doc_obs),
""" + HISTORY_TEMPLATE.format(p="c_", src="combined_obs"))

STREAM_FEED_DOCUMENTS_SQL = INGEST_FEED_DOCUMENTS_SQL

TRACK_FLEET_STREAM_SQL = "WITH " + DOCUMENT_HISTORY_CTE + "SELECT * FROM d_state"

STREAM_CLOSED_TRIPS_SQL = "WITH " + DOCUMENT_HISTORY_CTE + "SELECT * FROM d_trips WHERE end_time IS NOT NULL"

RESUME_TRACKING_FROM_ARCHIVE_SQL = "WITH " + COMBINED_HISTORY_CTE + "SELECT * FROM c_state"

WEEKLY_USAGE_BY_BIKE_SQL = "WITH " + COMBINED_HISTORY_CTE + f""",
week AS (SELECT * FROM c_trips WHERE end_time IS NOT NULL
         AND start_time > TIMESTAMPTZ '2026-12-08 00:00:00+00' - INTERVAL 168 HOUR),
by_bike AS (
  SELECT system_id, bike_id, sum({TRIP_KM}) AS total_distance,
         sum({seconds_sql('start_time', 'end_time')})::BIGINT AS total_seconds,
         count(*)::BIGINT AS total_trip_count
  FROM week GROUP BY system_id, bike_id)
SELECT system_id, bike_id, total_distance, total_seconds,
       {duration_text_sql('total_seconds')} AS total_time, total_trip_count
FROM by_bike ORDER BY total_distance DESC, system_id, bike_id
"""

LIVE_RESULTS_REFRESH_SQL = "WITH " + COMBINED_HISTORY_CTE + f""",
now_t AS (SELECT max(to_timestamp(last_updated)) AS now FROM judged_seeded WHERE accepted2)
SELECT feed_id, system_id, bike_id, lat, lon, vehicle_type_id, current_range_meters, distance,
       free_state_start
FROM (SELECT *, {km_sql(POINT[0], POINT[1], 'lat', 'lon')} * 1000.0 AS distance FROM c_state) s, now_t
WHERE is_free AND NOT is_reserved AND NOT is_disabled
  AND free_state_start > now_t.now - INTERVAL 1440 MINUTE AND distance < 500000
ORDER BY distance, system_id, bike_id, feed_id
"""
