"""Departure demand forecast per feed, grid cell and hour.

Departures are trip starts.  Demand follows the local clock, so each feed's
history is profiled by local hour of day: for a cell and hour h, the rate is
the number of departures that started in that cell at local hour h divided
by the number of distinct clock hours at local hour h that the feed's
accepted snapshots cover (partial days and outages therefore do not bias
it).  The forecast covers the 24 whole hours that follow the feed's last
snapshot: each gets the rate of its local hour of day.  Cells without
departures at an hour have no row (a forecast of zero).

Counting is a partial aggregation by (feed, cell, hour of day); exposure is
one small aggregation over snapshot times; the per-feed zone table has one
row per feed and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.functions.geo import grid_cell

HORIZON_HOURS = 24


def _local(c: str) -> Column:
    return F.from_utc_timestamp(F.col(c), F.col("timezone"))


def departure_demand_forecast(trips: DataFrame, timeline: DataFrame, feeds: DataFrame,
                              cells_per_degree: int = 100,
                              horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """trips: trip rows; timeline: accepted snapshots (feed_id,
    system_update_time); feeds: (feed_id, timezone).  Feeds without a known
    zone count in UTC."""
    def with_zone(rows: DataFrame) -> DataFrame:
        return (rows.join(feeds.select("feed_id", "timezone"), "feed_id", "left")
                .withColumn("timezone", F.coalesce("timezone", F.lit("UTC"))))

    snaps = with_zone(timeline)
    exposure = (snaps.groupBy("feed_id", F.hour(_local("system_update_time")).alias("hour_of_day"))
                .agg(F.countDistinct(F.date_trunc("hour", _local("system_update_time")))
                     .alias("n_observed_hours")))
    counts = (with_zone(trips)
              .groupBy("feed_id",
                       grid_cell("start_lat", cells_per_degree).alias("lat_cell"),
                       grid_cell("start_lon", cells_per_degree).alias("lon_cell"),
                       F.hour(_local("start_time")).alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("n_departures")))
    ahead = (snaps.groupBy("feed_id", "timezone")
             .agg(F.date_trunc("hour", F.max("system_update_time")).alias("_last"))
             .withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))))
             .select("feed_id", (F.col("_last") + F.make_interval(hours=F.col("_k"))).alias("hour"),
                     "timezone"))
    ahead = ahead.withColumn("hour_of_day", F.hour(_local("hour"))).drop("timezone")
    profile = counts.join(exposure, ["feed_id", "hour_of_day"])
    return (ahead.join(profile, ["feed_id", "hour_of_day"])
            .select("feed_id", "lat_cell", "lon_cell", "hour", "hour_of_day",
                    (F.col("n_departures") / F.col("n_observed_hours")).alias("expected_departures"),
                    "n_departures", "n_observed_hours"))
