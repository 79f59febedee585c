"""The document jobs stated in plain SQL (DuckDB dialect) over the
feed_documents table, as independent checks of `feeds`.

A bike element is judged on the JSON types DuckDB reports: numbers may also
arrive as text, booleans must be JSON booleans, times must be integers.
"""

_INT_TEXT = "'^-?[0-9]+$'"

# One row per document: validity, last_updated, bikes array and its length.
DOCS_CTE = f"""
docs AS (
  SELECT doc_id, feed_id, fetched_at, body, json_valid(body) AS valid,
         CASE WHEN json_valid(body)
              AND regexp_matches(json_extract_string(body, '$.last_updated'), {_INT_TEXT})
              AND json_type(body, '$.last_updated') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
              THEN CAST(json_extract_string(body, '$.last_updated') AS BIGINT) END AS last_updated,
         CASE WHEN json_valid(body)
              AND regexp_matches(json_extract_string(body, '$.ttl'), {_INT_TEXT})
              AND json_type(body, '$.ttl') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
              THEN TRY_CAST(json_extract_string(body, '$.ttl') AS INTEGER) END AS ttl,
         CASE WHEN json_valid(body) AND json_type(body, '$.data.bikes') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.data.bikes') AS INTEGER) END AS n_bikes
  FROM feed_documents),
bikes AS (
  SELECT d.doc_id, b.value AS b
  FROM docs d, json_each(d.body, '$.data.bikes') b
  WHERE d.valid AND json_type(d.body, '$.data.bikes') = 'ARRAY'),
"""


def _present(field: str) -> str:
    return f"coalesce(json_type(b, '$.{field}') NOT IN ('NULL'), FALSE)"


def _num(field: str, kind: str) -> str:
    pattern = ("'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'" if kind == "double"
               else "'^\\s*[+-]?[0-9]+\\s*$'")
    return (f"coalesce(json_type(b, '$.{field}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') "
            f"AND regexp_matches(json_extract_string(b, '$.{field}'), {pattern}), FALSE)")


BIKE_FAULT = " OR ".join(
    [f"NOT {_present(f)}" for f in ("system_id", "bike_id", "vehicle_type_id", "pricing_plan_id")]
    + [f"coalesce(json_type(b, '$.{f}') <> 'BOOLEAN', TRUE)" for f in ("is_reserved", "is_disabled")]
    + [f"NOT {_num('lat', 'double')}", f"NOT {_num('lon', 'double')}",
       f"NOT {_num('current_range_meters', 'int')}",
       "NOT coalesce(json_type(b, '$.last_reported') IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND "
       f"regexp_matches(json_extract_string(b, '$.last_reported'), {_INT_TEXT}), FALSE)"])

VERDICTS_CTE = DOCS_CTE + f"""
faults AS (
  SELECT doc_id, bool_or(json_type(b) <> 'OBJECT' OR {BIKE_FAULT}) AS fault,
         count(*) AS n, count(DISTINCT (json_extract_string(b, '$.system_id'),
                                        json_extract_string(b, '$.bike_id'))) AS n_keys
  FROM bikes GROUP BY doc_id),
verdicts AS (
  SELECT d.*, CASE
      WHEN NOT d.valid THEN 'malformed'
      WHEN d.last_updated IS NULL THEN 'no_time'
      WHEN d.n_bikes IS NULL OR d.n_bikes = 0 THEN 'no_bikes'
      WHEN f.fault THEN 'missing_value'
      WHEN f.n_keys < f.n THEN 'duplicate_bike' END AS reason
  FROM docs d LEFT JOIN faults f USING (doc_id)),
judged AS (
  SELECT *, reason IS NULL AND (mark IS NULL OR last_updated > mark) AS accepted
  FROM (SELECT *, max(CASE WHEN reason IS NULL THEN last_updated END)
                  OVER (PARTITION BY feed_id ORDER BY doc_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
        FROM verdicts) v)
"""

REJECTED_DOCUMENTS_SQL = ("WITH " + VERDICTS_CTE +
                          "SELECT doc_id, feed_id, reason FROM verdicts WHERE reason IS NOT NULL")

ACCEPT_NEWER_DOCUMENTS_SQL = ("WITH " + VERDICTS_CTE +
                              "SELECT doc_id, feed_id, to_timestamp(last_updated) AS system_update_time, "
                              "ttl, n_bikes FROM judged WHERE accepted")

DOCUMENT_INGEST_LOG_SQL = "WITH " + VERDICTS_CTE + """
SELECT doc_id, feed_id, fetched_at, to_timestamp(last_updated) AS system_update_time,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN accepted THEN 'accepted'
            ELSE 'not_newer' END AS status,
       reason, n_bikes
FROM judged
"""

LOAD_FEED_DOCUMENTS_SQL = f"""
SELECT doc_id, feed_id, CASE WHEN fetched_at < TIMESTAMPTZ '2026-12-07 12:00:00+00' THEN 1 ELSE 2 END AS run,
       CASE WHEN known THEN status ELSE 'unregistered' END AS status, CASE WHEN known THEN reason END AS reason,
       CASE WHEN known AND status = 'accepted' THEN n_bikes ELSE 0 END AS n_stored
FROM ({DOCUMENT_INGEST_LOG_SQL}) log
LEFT JOIN (SELECT feed_id, true AS known FROM feed_registry) r USING (feed_id)
"""

FEED_HEALTH_SQL = "WITH " + VERDICTS_CTE + """,
log AS (SELECT *, to_timestamp(last_updated) AS t,
               CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN accepted THEN 'accepted'
                    ELSE 'not_newer' END AS status FROM judged),
gaps AS (SELECT feed_id, max(gap) AS max_gap_seconds FROM (
           SELECT feed_id, last_updated - lag(last_updated) OVER (PARTITION BY feed_id ORDER BY last_updated) AS gap
           FROM log WHERE status = 'accepted') g GROUP BY feed_id)
SELECT l.feed_id, count(*)::BIGINT AS n_docs,
       count(*) FILTER (WHERE status = 'accepted')::BIGINT AS n_accepted,
       count(*) FILTER (WHERE status = 'rejected')::BIGINT AS n_rejected,
       count(*) FILTER (WHERE status = 'not_newer')::BIGINT AS n_not_newer,
       max(g.max_gap_seconds)::BIGINT AS max_gap_seconds,
       max(CASE WHEN status = 'accepted'
                THEN CAST(floor((epoch_us(fetched_at) - epoch_us(t)) / 1000000.0) AS BIGINT) END)
         AS max_delay_seconds
FROM log l LEFT JOIN gaps g USING (feed_id) GROUP BY l.feed_id
"""


def _text(path: str) -> str:
    return f"json_extract_string(b, '$.{path}')"


def _double(field: str) -> str:
    return f"CASE WHEN {_num(field, 'double')} THEN TRY_CAST(trim({_text(field)}) AS DOUBLE) END"


_FLAT_COLUMNS = f"""
    {_text('system_id')} AS system_id, {_text('bike_id')} AS bike_id,
    {_double('lat')} AS lat, {_double('lon')} AS lon,
    CASE WHEN json_type(b, '$.is_reserved') = 'BOOLEAN'
         THEN CAST(json_extract(b, '$.is_reserved') AS BOOLEAN) END AS is_reserved,
    CASE WHEN json_type(b, '$.is_disabled') = 'BOOLEAN'
         THEN CAST(json_extract(b, '$.is_disabled') AS BOOLEAN) END AS is_disabled,
    {_text('vehicle_type_id')} AS vehicle_type_id,
    CASE WHEN json_type(b, '$.last_reported') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
          AND regexp_matches({_text('last_reported')}, {_INT_TEXT})
         THEN to_timestamp(CAST({_text('last_reported')} AS BIGINT)) END AS last_reported,
    CASE WHEN {_num('current_range_meters', 'int')}
         THEN TRY_CAST(trim({_text('current_range_meters')}) AS INTEGER) END AS current_range_meters,
    {_text('station_id')} AS station_id, {_text('pricing_plan_id')} AS pricing_plan_id"""

FLATTEN_DOCUMENTS_SQL = "WITH " + DOCS_CTE.rstrip().rstrip(",") + f"""
SELECT d.doc_id, d.feed_id, to_timestamp(d.last_updated) AS system_update_time, {_FLAT_COLUMNS},
       {_text('rental_uris.android')} AS rental_uri_android,
       {_text('rental_uris.ios')} AS rental_uri_ios
FROM bikes JOIN docs d USING (doc_id)
"""

# The registry of these tables renames last_updated to system_update_time and
# the two rental links, and converts both times from epoch seconds.
INGEST_FEED_DOCUMENTS_SQL = "WITH " + VERDICTS_CTE + f"""
SELECT j.feed_id, to_timestamp(j.last_updated) AS system_update_time,
       {_text('system_id')} AS system_id, {_text('bike_id')} AS bike_id,
       CAST({_double('lat')} AS FLOAT) AS lat, CAST({_double('lon')} AS FLOAT) AS lon,
       CAST(json_extract(b, '$.is_reserved') AS BOOLEAN) AS is_reserved,
       CAST(json_extract(b, '$.is_disabled') AS BOOLEAN) AS is_disabled,
       {_text('vehicle_type_id')} AS vehicle_type_id,
       to_timestamp(CAST({_text('last_reported')} AS BIGINT)) AS last_reported,
       TRY_CAST(trim({_text('current_range_meters')}) AS INTEGER) AS current_range_meters,
       {_text('station_id')} AS station_id, {_text('pricing_plan_id')} AS pricing_plan_id,
       coalesce({_text('rental_uris.android')}, '') AS rental_uri_android,
       coalesce({_text('rental_uris.ios')}, '') AS rental_uri_ios
FROM bikes JOIN judged j USING (doc_id) WHERE j.accepted
"""
