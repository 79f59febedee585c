"""Validation of archived observations.

A snapshot lists each bike once.  Loads that were appended twice leave exact
repeats, which collapse; a snapshot that lists one bike with two different
sets of values cannot be trusted, so it is rejected whole (dropping just the
offending rows would make that bike look absent and invent a trip).

One shuffle of the rows, by bike, serves the de-duplication, the count of
versions per key and all windows of `history`.  What is known of snapshots, one
small row for each, goes to the rows and not the other way round.  The plan is the
same at every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.schemas import BIKE_KEY, OBSERVATION_COLUMNS, OBSERVATION_KEY, SNAPSHOT_KEY


#: Observations that one task sorts.  They fit in its memory, and the fewer bikes a
#: task holds, the better their rows compress on the way to it.
ROWS_A_TASK = 100_000


def parts_by_bike(sightings: DataFrame) -> int:
    """In how many parts to deal the rows by bike: the more rows, the more parts."""
    return max(sightings.sparkSession.sparkContext.defaultParallelism, sightings.count() // ROWS_A_TASK + 1)


def distinct_rows(sightings: DataFrame) -> DataFrame:
    """Exact repeats collapsed, hash-partitioned by bike.

    Key columns are never NULL in a valid observation; stating that here
    keeps the scan identical for every branch that reads it (the snapshot
    join would otherwise infer NOT NULL filters for one branch only), so
    the shuffle is computed once and reused.
    """
    keyed = sightings.where(F.col("feed_id").isNotNull() & F.col("system_update_time").isNotNull()
                            & F.col("system_id").isNotNull() & F.col("bike_id").isNotNull())
    return keyed.select(*OBSERVATION_COLUMNS).repartition(parts_by_bike(sightings), *BIKE_KEY).dropDuplicates()


def key_versions(rows: DataFrame) -> DataFrame:
    """Distinct versions per observation key (input: `distinct_rows`), and the
    area they span."""
    on_earth = F.when(F.abs("lat") <= 90, F.col("lat"))
    return rows.groupBy(*OBSERVATION_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"), F.min(on_earth).alias("south"), F.max(on_earth).alias("north"),
        F.min("lon").alias("west"), F.max("lon").alias("east"))


def snapshot_verdicts(rows: DataFrame) -> DataFrame:
    """One row per snapshot: n_bikes listed, whether a bike conflicts, and the
    area the bikes span."""
    return (key_versions(rows)
            .groupBy(*SNAPSHOT_KEY)
            .agg(F.count(F.lit(1)).alias("n_bikes"),
                 (F.max("n_versions") > 1).alias("conflict"),
                 F.min("south").alias("south"), F.max("north").alias("north"),
                 F.min("west").alias("west"), F.max("east").alias("east")))


def timeline_from_verdicts(verdicts: DataFrame) -> DataFrame:
    """Accepted snapshots per feed in time order, with the next one's time.

    One row per snapshot, so the window per feed sorts snapshot times only,
    never sightings.
    """
    w = Window.partitionBy("feed_id").orderBy("system_update_time")
    return (verdicts.where(~F.col("conflict"))
            .select("feed_id", "system_update_time",
                    F.lead("system_update_time").over(w).alias("next_time"),
                    "n_bikes", "south", "north", "west", "east"))


def join_timeline(rows: DataFrame, timeline: DataFrame) -> DataFrame:
    """Attach next_time to each row of an accepted snapshot; rows of rejected
    snapshots fall out of the inner join.  The timeline has one small row for
    thousands of observations, so it is sent to them and they stay dealt by bike."""
    return rows.join(F.broadcast(timeline.select("feed_id", "system_update_time", "next_time")), SNAPSHOT_KEY)


class ArchiveView:
    """Accepted observations of an archive and their snapshot timeline.

    `accepted` carries next_time (the feed's next accepted snapshot, NULL for
    the last) beside the stored columns; `timeline` has one row per accepted
    snapshot.  Both derive from one shuffle of the raw sightings.
    """

    def __init__(self, sightings: DataFrame):
        self.rows = distinct_rows(sightings)
        self.verdicts = snapshot_verdicts(self.rows)
        self.timeline = timeline_from_verdicts(self.verdicts)
        self.accepted = join_timeline(self.rows, self.timeline)

    def accepted_rows(self) -> DataFrame:
        return self.accepted.select(*OBSERVATION_COLUMNS)


def accepted_sightings(sightings: DataFrame) -> DataFrame:
    """Validated observations: distinct rows of every snapshot without a
    conflicting bike, all stored columns."""
    return ArchiveView(sightings).accepted_rows()


def rejected_snapshots(sightings: DataFrame) -> DataFrame:
    """Snapshots rejected for a conflict, with the conflicting bike keys."""
    rows = distinct_rows(sightings)
    return (key_versions(rows).where(F.col("n_versions") > 1)
            .groupBy(*SNAPSHOT_KEY)
            .agg(F.sort_array(F.collect_list(F.struct("system_id", "bike_id"))).alias("conflicting_bikes")))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys listed more than once: n_rows and n_versions (distinct rows with
    the key, NULL equal to NULL).

    Rows are dealt once, by bike where the keys name one, and counted where they
    are.
    """
    dealt = df.repartition(*([k for k in keys if k in BIKE_KEY] or keys))
    versions = dealt.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(*keys)
            .agg(F.sum("_n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).cast("long").alias("n_versions"))
            .where(F.col("n_rows") > 1))


def sighting_quality(sightings: DataFrame) -> DataFrame:
    """Per feed: rows, exact repeats, rejected snapshots, empty links, missing
    stations."""
    counts = (sightings.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("rental_uri_android") == "", 1).otherwise(0)).cast("long").alias("n_empty_android"),
        F.sum(F.when(F.col("rental_uri_ios") == "", 1).otherwise(0)).cast("long").alias("n_empty_ios"),
        F.sum(F.when(F.col("station_id").isNull(), 1).otherwise(0)).cast("long").alias("n_no_station")))
    rows = distinct_rows(sightings)
    n_distinct = rows.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_distinct"))
    conflicts = (snapshot_verdicts(rows).groupBy("feed_id")
                 .agg(F.sum(F.when(F.col("conflict"), 1).otherwise(0)).cast("long")
                      .alias("n_conflict_snapshots")))
    return (counts.join(n_distinct, "feed_id").join(conflicts, "feed_id")
            .select("feed_id", "n_rows",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
                    "n_conflict_snapshots", "n_empty_android", "n_empty_ios", "n_no_station"))


def pending(observations: DataFrame, applied: DataFrame) -> DataFrame:
    """Staging purge: observations of snapshots not in the applied timeline
    (feed_id, system_update_time); applied snapshots go whole, others stay
    whole."""
    return observations.join(applied.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti")
