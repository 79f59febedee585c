"""Departure forecast: brute-force check of the rates, and a held-out day."""

from collections import Counter
from datetime import timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from velotide.operators import history, validation
from velotide.operators.forecast import departure_demand_forecast


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    view = validation.ArchiveView(spark.read.parquet(f"{data_dir}/bike_sightings.parquet"))
    trips = history.trips(history.annotate(view.accepted))
    feeds = spark.read.parquet(f"{data_dir}/feed_registry.parquet")
    return trips, view.timeline, feeds


def test_rates_match_brute_force(spark, inputs):
    import math
    trips, timeline, feeds = inputs
    got = {(r["feed_id"], r["lat_cell"], r["lon_cell"], r["hour_of_day"]): r["expected_departures"]
           for r in departure_demand_forecast(trips, timeline, feeds).collect()}
    zones = {r["feed_id"]: ZoneInfo(r["timezone"]) for r in feeds.collect()}

    def local(ts, f):
        return ts.replace(tzinfo=timezone.utc).astimezone(zones[f])
    hours = {}
    for r in timeline.collect():
        t = local(r["system_update_time"], r["feed_id"])
        hours.setdefault((r["feed_id"], t.hour), set()).add(t.replace(minute=0, second=0, microsecond=0))
    deps = Counter()
    for r in trips.collect():
        t = local(r["start_time"], r["feed_id"])
        deps[(r["feed_id"], math.floor(float(r["start_lat"]) * 100), math.floor(float(r["start_lon"]) * 100),
              t.hour)] += 1
    expected = {k: n / len(hours[(k[0], k[3])]) for k, n in deps.items() if (k[0], k[3]) in hours}
    assert set(got) <= set(expected)
    for k, v in got.items():
        assert v == pytest.approx(expected[k])
    assert len(got) > 0


def test_held_out_day_beats_zero_forecast(spark, inputs):
    trips, timeline, feeds = inputs
    cut = timeline.agg(F.max("system_update_time")).first()[0] - timedelta(days=1)
    train = departure_demand_forecast(trips.where(F.col("start_time") <= F.lit(cut)),
                                      timeline.where(F.col("system_update_time") <= F.lit(cut)), feeds)
    fc = train.groupBy("feed_id", "hour").agg(F.sum("expected_departures").alias("f"))
    actual = (trips.where(F.col("start_time") > F.lit(cut))
              .groupBy("feed_id", F.date_trunc("hour", "start_time").alias("hour")).count())
    joined = fc.join(actual, ["feed_id", "hour"], "full").fillna(0, ["f", "count"])
    err = joined.agg(F.avg(F.abs(F.col("f") - F.col("count"))).alias("mae"),
                     F.avg(F.col("count")).alias("zero_mae")).first()
    assert err["mae"] < err["zero_mae"]
