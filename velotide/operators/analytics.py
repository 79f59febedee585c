"""Fleet analytics over observations, trips and state.

All of these are aggregations or filters on outputs of `history`; none needs
more than one shuffle of its own, and every aggregation is partial
(map-side combine) before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.durations import minus_hours, seconds_between
from velotide.functions.geo import grid_cell, trip_km
from velotide.operators.history import departs_after
from velotide.operators.search import available
from velotide.schemas import BIKE_KEY, SNAPSHOT_KEY, TRIP_COLUMNS


def _count_if(cond) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def availability_series(accepted: DataFrame) -> DataFrame:
    """Per accepted snapshot: bikes listed, rentable, reserved and disabled."""
    return accepted.groupBy(*SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("n_listed"),
        _count_if(~F.col("is_reserved") & ~F.col("is_disabled")).alias("n_available"),
        _count_if(F.col("is_reserved")).alias("n_reserved"),
        _count_if(F.col("is_disabled")).alias("n_disabled"))


def station_occupancy(accepted: DataFrame) -> DataFrame:
    """Bikes parked per station and accepted snapshot."""
    return (accepted.where(F.col("station_id").isNotNull())
            .groupBy("feed_id", "system_update_time", "station_id")
            .agg(F.count(F.lit(1)).alias("n_bikes"),
                 _count_if(~F.col("is_reserved") & ~F.col("is_disabled")).alias("n_available")))


def hourly_trip_flow(trips: DataFrame) -> DataFrame:
    """Trips started and ended per feed and UTC hour.

    Each trip contributes a start event and, when closed, an end event; one
    aggregation over the union counts both.
    """
    starts = trips.select("feed_id", F.date_trunc("hour", "start_time").alias("hour"),
                          F.lit(1).alias("s"), F.lit(0).alias("e"), trip_km().alias("km"))
    ends = (trips.where(F.col("end_time").isNotNull())
            .select("feed_id", F.date_trunc("hour", "end_time").alias("hour"),
                    F.lit(0).alias("s"), F.lit(1).alias("e"), F.lit(None).cast("double").alias("km")))
    return (starts.unionByName(ends).groupBy("feed_id", "hour")
            .agg(F.sum("s").cast("long").alias("n_started"),
                 F.sum("e").cast("long").alias("n_ended"),
                 F.sum("km").alias("km_started")))


def daily_usage_by_bike(trips: DataFrame) -> DataFrame:
    """Closed trips per bike and UTC day of their start: count, km, seconds."""
    closed = trips.where(F.col("end_time").isNotNull())
    return (closed.groupBy(*BIKE_KEY, F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.sum(trip_km()).alias("total_km"),
                 F.sum(seconds_between("start_time", "end_time")).cast("long").alias("total_seconds")))


def long_idle_bikes(state: DataFrame, now, idle_hours: float) -> DataFrame:
    """Free bikes whose free-since is at or before now - idle_hours."""
    from velotide.functions.durations import instant
    return (state.where(F.col("is_free") & (F.col("free_state_start") <= minus_hours(now, idle_hours)))
            .select(*BIKE_KEY, "lat", "lon", "free_state_start",
                    seconds_between("free_state_start", instant(now)).alias("idle_seconds")))


def overdue_open_trips(trips: DataFrame, now, limit_hours: float) -> DataFrame:
    """Open trips that started at or before now - limit_hours."""
    from velotide.functions.durations import instant
    return (trips.where(F.col("end_time").isNull()
                        & (F.col("start_time") <= minus_hours(now, limit_hours)))
            .select(*TRIP_COLUMNS, seconds_between("start_time", instant(now)).alias("away_seconds")))


def origin_destination_grid(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Closed-trip flows between grid cells: count and km per cell pair."""
    closed = trips.where(F.col("end_time").isNotNull())
    return (closed.groupBy("feed_id",
                           grid_cell("start_lat", cells_per_degree).alias("from_lat_cell"),
                           grid_cell("start_lon", cells_per_degree).alias("from_lon_cell"),
                           grid_cell("end_lat", cells_per_degree).alias("to_lat_cell"),
                           grid_cell("end_lon", cells_per_degree).alias("to_lon_cell"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum(trip_km()).alias("total_km")))


def low_range_available(state: DataFrame, threshold_m: int) -> DataFrame:
    """Available motorised bikes (range above 0) with range below the threshold."""
    return (available(state)
            .where((F.col("current_range_meters") > 0) & (F.col("current_range_meters") < threshold_m))
            .select(*BIKE_KEY, "lat", "lon", "vehicle_type_id", "current_range_meters", "station_id"))


def approx_distinct_bikes_per_day(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bikes per feed and UTC day.

    Sketches merge map-side, so a large feed costs one small sketch per
    partition rather than a shuffle of its bike ids.
    """
    return (accepted.groupBy("feed_id", F.to_date("system_update_time").alias("day"))
            .agg(F.approx_count_distinct(F.struct("system_id", "bike_id"), rsd)
                 .cast("long").alias("n_bikes_approx")))


def duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed: closed-trip count and approximate p50, p90, p99 duration."""
    closed = trips.where(F.col("end_time").isNotNull())
    q = F.percentile_approx(seconds_between("start_time", "end_time"), [0.5, 0.9, 0.99], accuracy)
    return (closed.groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("n_trips"), q.alias("_q"))
            .select("feed_id", "n_trips", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


def top_bikes_by_distance(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k bikes with the greatest total km over closed trips, ranked.

    orderBy + limit plans as a top-k (each partition keeps k candidates), so
    only k rows per partition reach the final merge.
    """
    closed = trips.where(F.col("end_time").isNotNull())
    per_bike = (closed.groupBy("system_id", "bike_id")
                .agg(F.sum(trip_km()).alias("total_km"), F.count(F.lit(1)).alias("n_trips")))
    top = per_bike.orderBy(F.col("total_km").desc_nulls_last(), "system_id", "bike_id").limit(k)
    # The ranking window runs over the k rows that survived the limit.
    w = Window.orderBy(F.col("total_km").desc_nulls_last(), "system_id", "bike_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "system_id", "bike_id", "total_km", "n_trips")


def bike_id_rotation(state: DataFrame, trips: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per feed: share of bikes away for good.  Feeds whose ids rotate after
    each rental leave almost every bike with an open trip."""
    bikes = state.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_bikes"),
                                         _count_if(~F.col("is_free")).alias("n_open"))
    closed = (trips.where(F.col("end_time").isNotNull()).groupBy("feed_id")
              .agg(F.count(F.lit(1)).alias("n_closed_trips")))
    share = F.col("n_open") / F.col("n_bikes")
    return (bikes.join(closed, "feed_id", "left")
            .select("feed_id", "n_bikes", "n_open",
                    F.coalesce("n_closed_trips", F.lit(0)).cast("long").alias("n_closed_trips"),
                    share.alias("open_share"), (share > threshold).alias("suspect")))


def bike_utilisation(accepted: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per bike: snapshots from its first sighting to the feed's last, the
    ones listing it, and the share it was away."""
    w = Window.partitionBy("feed_id").orderBy(F.col("system_update_time").desc())
    remaining = timeline.select("feed_id", F.col("system_update_time").alias("first_seen"),
                                F.count(F.lit(1)).over(w).alias("n_span"))
    bikes = (accepted.groupBy(*BIKE_KEY)
             .agg(F.min("system_update_time").alias("first_seen"),
                  F.count(F.lit(1)).alias("n_listed")))
    return (bikes.join(remaining, ["feed_id", "first_seen"])
            .select(*BIKE_KEY, "n_span", "n_listed",
                    (F.lit(1.0) - F.col("n_listed") / F.col("n_span")).alias("away_share")))


def snapshot_transitions(annotated: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per accepted snapshot after a feed's first: bikes new, stayed,
    returned (relative to the previous snapshot) and departed."""
    seq = (annotated.withColumn("_prev_next", F.col("prev_next_time"))
           .withColumn("_first", F.col("prev_reported").isNull()))
    listed = seq.select(
        "feed_id", "system_update_time",
        F.when(F.col("_first"), 1).otherwise(0).alias("n_new"),
        F.when(~F.col("_first") & (F.col("_prev_next") == F.col("system_update_time")), 1)
        .otherwise(0).alias("n_stayed"),
        F.when(~F.col("_first") & (F.col("_prev_next") != F.col("system_update_time")), 1)
        .otherwise(0).alias("n_returned"),
        F.lit(0).alias("n_departed"))
    departed = seq.where(departs_after()).select(
        "feed_id", F.col("next_time").alias("system_update_time"),
        F.lit(0).alias("n_new"), F.lit(0).alias("n_stayed"), F.lit(0).alias("n_returned"),
        F.lit(1).alias("n_departed"))
    counts = (listed.unionByName(departed).groupBy(*SNAPSHOT_KEY)
              .agg(*[F.sum(c).cast("long").alias(c)
                     for c in ["n_new", "n_stayed", "n_returned", "n_departed"]]))
    later = _not_first(timeline)
    return (later.join(counts, SNAPSHOT_KEY, "left")
            .select("feed_id", "system_update_time",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ["n_new", "n_stayed", "n_returned", "n_departed"]]))


def _not_first(timeline: DataFrame) -> DataFrame:
    w = Window.partitionBy("feed_id").orderBy("system_update_time")
    return (timeline.select("feed_id", "system_update_time",
                            F.lag("system_update_time").over(w).alias("_prev"))
            .where(F.col("_prev").isNotNull()).select(*SNAPSHOT_KEY))


def ridden_distance_by_bike(annotated: DataFrame) -> DataFrame:
    """Distance really ridden per bike, from the range its battery lost.

    A closed trip on which the range fell is measured by the loss.  Any other
    covered its straight line times the feed's detour factor, which is what the
    feed's measured trips covered for each straight kilometre.
    """
    range_after = F.lead("current_range_meters").over(Window.partitionBy(*BIKE_KEY).orderBy("system_update_time"))
    closed = (annotated.withColumn("range_after", range_after).where(departs_after() & F.col("next_seen").isNotNull())
              .select(*BIKE_KEY, "current_range_meters", "range_after", F.col("lat").alias("start_lat"),
                      F.col("lon").alias("start_lon"), F.col("next_lat").alias("end_lat"), F.col("next_lon").alias("end_lon")))
    measured = (F.col("current_range_meters") > F.col("range_after")) & (F.col("range_after") > 0)
    trips = closed.select(*BIKE_KEY, trip_km().alias("km"), F.coalesce(measured, F.lit(False)).alias("measured"),
                          ((F.col("current_range_meters") - F.col("range_after")) / 1000).alias("lost_km"))
    bikes = trips.groupBy(*BIKE_KEY).agg(
        F.count(F.lit(1)).alias("n_trips"), _count_if(F.col("measured")).alias("n_measured"), F.sum("km").alias("straight_km"),
        F.sum(F.when(F.col("measured"), F.col("lost_km")).otherwise(0.0)).alias("lost_km"),
        F.sum(F.when(F.col("measured"), F.col("km")).otherwise(0.0)).alias("measured_km"),
        F.sum(F.when(F.col("measured"), 0.0).otherwise(F.col("km"))).alias("other_km"))
    detours = bikes.groupBy("feed_id").agg(
        F.coalesce(F.sum("lost_km") / F.nullif(F.sum("measured_km"), F.lit(0.0)), F.lit(1.0)).alias("detour"))
    return bikes.join(detours, "feed_id").select(
        *BIKE_KEY, "n_trips", "n_measured", "straight_km", (F.col("lost_km") + F.col("other_km") * F.col("detour")).alias("ridden_km"))


def stockouts_by_cell(annotated: DataFrame, timeline: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Per grid cell and hour of day: how long a bike could be rented there,
    how long none could, and how many trips began.

    A snapshot stands until the feed's next one and counts towards its own
    hour; the last one stands for no time.
    """
    stands = F.coalesce(seconds_between("system_update_time", "next_time"), F.lit(0))
    hour = F.hour("system_update_time").alias("hour_of_day")
    cell = ["feed_id", "lat_cell", "lon_cell"]
    listed = annotated.select(
        "feed_id", grid_cell("lat", cells_per_degree).alias("lat_cell"), grid_cell("lon", cells_per_degree).alias("lon_cell"),
        "system_update_time", "next_time", (~F.col("is_reserved") & ~F.col("is_disabled")).alias("rentable"), departs_after().cast("int").alias("departs"))
    snapshots = listed.groupBy(*cell, "system_update_time", "next_time").agg(
        F.max("rentable").alias("stocked"), F.sum("departs").alias("n_departures"))
    hours = snapshots.groupBy(*cell, hour).agg(
        F.sum(F.when(F.col("stocked"), stands).otherwise(0)).alias("stocked_seconds"), F.sum("n_departures").alias("n_departures"))
    # At most 24 entries per cell; hours in which nothing was listed are filled in from them.
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour_of_day", F.struct("stocked_seconds", "n_departures"))))
    day = hours.groupBy(*cell).agg(by_hour.alias("seen")).select(*cell, "seen", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    total = timeline.groupBy("feed_id", hour).agg(F.sum(stands).alias("seconds"))
    stocked = F.coalesce(F.col("seen")[F.col("hour_of_day")]["stocked_seconds"], F.lit(0)).cast("long")
    return day.join(total, ["feed_id", "hour_of_day"], "left").select(
        *cell, "hour_of_day", stocked.alias("stocked_seconds"), (F.coalesce("seconds", F.lit(0)) - stocked).cast("long").alias("empty_seconds"),
        F.coalesce(F.col("seen")[F.col("hour_of_day")]["n_departures"], F.lit(0)).cast("long").alias("n_departures"))
