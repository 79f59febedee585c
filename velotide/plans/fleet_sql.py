"""The stored-fleet jobs stated in plain SQL (DuckDB dialect), as independent
checks of `fleet`."""

from velotide.plans.archive_sql import SEQUENCE_CTE

COMMIT_FLEET_UPDATE_SQL = "WITH " + SEQUENCE_CTE + """,
counts AS (
  SELECT feed_id, system_id, bike_id, count(end_time) AS n_closed_trips,
         max(start_time) FILTER (end_time IS NULL) AS open_trip_start
  FROM trips GROUP BY ALL)
SELECT feed_id, system_id, bike_id, is_free, free_state_start, last_reported,
       coalesce(n_closed_trips, 0) AS n_closed_trips, open_trip_start
FROM state LEFT JOIN counts USING (feed_id, system_id, bike_id)
"""

REVENUE_BY_BIKE_SQL = "WITH " + SEQUENCE_CTE + """,
valid AS MATERIALIZED (SELECT feed_id, doc_id, CASE WHEN json_valid(body) THEN body END AS body FROM plan_documents),
lists AS (
  SELECT f.bike_feed_id AS list_feed, to_timestamp(CAST(body->>'last_updated' AS BIGINT)) AS valid_from,
         arg_max(body, doc_id) AS list
  FROM valid JOIN plan_feeds f USING (feed_id) WHERE body IS NOT NULL GROUP BY ALL),
plans AS (
  SELECT list_feed, valid_from, p->>'plan_id' AS plan_id, p->>'currency' AS currency,
         CAST(p->>'price' AS DOUBLE) AS price, json_extract(p, '$.per_min_pricing[*]') AS steps
  FROM (SELECT list_feed, valid_from, unnest(json_extract(list, '$.data.plans[*]')) AS p FROM lists) x),
timed AS (
  SELECT t.*, l.valid_from, (epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS m
  FROM (SELECT * FROM trips WHERE end_time IS NOT NULL) t
  ASOF LEFT JOIN lists l ON t.feed_id = l.list_feed AND t.start_time >= l.valid_from)
SELECT feed_id, system_id, bike_id, currency, count(*) AS n_trips,
       sum(price + coalesce(list_sum(list_transform(steps, lambda s:
         CAST(s->>'rate' AS DOUBLE) * greatest(0, ceil(
           (least(m, coalesce(CAST(s->>'end' AS DOUBLE), 1e18)) - CAST(s->>'start' AS DOUBLE))
           / CAST(s->>'interval' AS DOUBLE))))), 0)) AS revenue
FROM timed t LEFT JOIN plans p
  ON t.feed_id = p.list_feed AND t.valid_from = p.valid_from AND t.pricing_plan_id = p.plan_id
GROUP BY feed_id, system_id, bike_id, currency
"""

LOAD_PRICING_PLANS_SQL = """
WITH valid AS MATERIALIZED (SELECT feed_id, doc_id, CASE WHEN json_valid(body) THEN body END AS body FROM plan_documents),
lists AS (
  SELECT f.bike_feed_id, to_timestamp(CAST(body->>'last_updated' AS BIGINT)) AS valid_from, arg_max(body, doc_id) AS list
  FROM valid JOIN plan_feeds f USING (feed_id) WHERE body IS NOT NULL GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER w AS nr, lead(valid_from) OVER w AS until
             FROM lists WINDOW w AS (PARTITION BY bike_feed_id ORDER BY valid_from)),
offers AS (
  SELECT bike_feed_id, valid_from, until, nr, p->>'plan_id' AS plan_id, p->>'name' AS plan_name, p->>'currency' AS currency,
         CAST(p->>'price' AS DOUBLE) AS price,
         list_transform(json_extract(p, '$.per_min_pricing[*]'), lambda s: {
           'start': CAST(s->>'start' AS INTEGER), 'rate': CAST(s->>'rate' AS DOUBLE),
           'interval': CAST(s->>'interval' AS INTEGER), 'end': CAST(s->>'end' AS INTEGER)}) AS per_min_pricing
  FROM (SELECT *, unnest(json_extract(list, '$.data.plans[*]')) AS p FROM numbered) x),
islands AS (
  SELECT *, nr - row_number() OVER (PARTITION BY bike_feed_id, plan_id, plan_name, currency, price, per_min_pricing ORDER BY nr) AS island
  FROM offers)
SELECT bike_feed_id, plan_id, min(valid_from) AS valid_from, arg_max_null(until, nr) AS valid_to,
       plan_name, currency, price, per_min_pricing
FROM islands GROUP BY bike_feed_id, plan_id, plan_name, currency, price, per_min_pricing, island
"""


def _night_sql(night: str, before: str) -> str:
    """What a nightly run stores and applies, from all snapshots before it."""
    cut = f"(SELECT * FROM bike_sightings WHERE system_update_time < TIMESTAMPTZ '{night}+00')"
    return f"""
SELECT * FROM (WITH {SEQUENCE_CTE.replace("FROM bike_sightings", f"FROM {cut} b")},
applied AS (SELECT feed_id, count(*) FILTER (system_update_time >= TIMESTAMPTZ '{before}+00') AS n_applied
            FROM timeline GROUP BY feed_id),
bikes AS (SELECT feed_id, count(*) AS n_bikes, count(*) FILTER (is_free) AS n_free FROM state GROUP BY feed_id),
ridden AS (SELECT feed_id, count(end_time) AS n_closed, count(*) - count(end_time) AS n_open FROM trips GROUP BY feed_id)
SELECT TIMESTAMPTZ '{night}+00' AS run_at, feed_id, n_applied, n_bikes, n_free,
       coalesce(n_closed, 0) AS n_closed, coalesce(n_open, 0) AS n_open
FROM applied JOIN bikes USING (feed_id) LEFT JOIN ridden USING (feed_id)) night"""


NIGHTS = [f"2026-12-{day:02d} 00:00:00" for day in range(1, 8)]
REGULAR_FLEET_UPDATES_SQL = " UNION ALL ".join(_night_sql(b, a) for a, b in zip(NIGHTS, NIGHTS[1:]))
