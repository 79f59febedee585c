"""Approximate aggregates against exact brute-force values."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from velotide.plans import archive


def test_distinct_bikes_within_five_percent(spark, data_dir):
    approx = archive.approx_distinct_bikes_per_day(spark, data_dir)
    exact = (archive.accepted_sightings(spark, data_dir)
             .groupBy("feed_id", F.to_date("system_update_time").alias("day"))
             .agg(F.countDistinct("system_id", "bike_id").alias("n")))
    rows = approx.join(exact, ["feed_id", "day"], "full").collect()
    assert rows
    for r in rows:
        assert abs(r["n_bikes_approx"] - r["n"]) <= 0.05 * r["n"]


def _rank_ok(sorted_values, value, p):
    n = len(sorted_values)
    lo, hi = bisect_left(sorted_values, value), bisect_right(sorted_values, value)
    return value in sorted_values and lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_trip_duration_quantiles_rank_tolerance(spark, data_dir):
    m = archive.trip_metrics(spark, data_dir).where(F.col("end_time").isNotNull())
    by_feed = {}
    for r in m.select("feed_id", "duration_seconds").collect():
        by_feed.setdefault(r[0], []).append(r[1])
    for r in archive.trip_duration_quantiles(spark, data_dir).collect():
        vals = sorted(by_feed[r["feed_id"]])
        assert r["n_trips"] == len(vals)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], p), (r["feed_id"], col)
