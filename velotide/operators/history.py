"""Trips and bike state from a whole history in one pass.

Input: accepted observations that carry `next_time`, the feed's next accepted
snapshot after the observation's own (NULL for the feed's last snapshot).

Per bike, in snapshot order:
  * a trip starts at an observation whose next snapshot exists and does not
    list the bike; the bike's next observation ends it, or it stays open;
  * a spell of presence starts at an observation that is not the snapshot
    right after the bike's previous one; free-since is the least
    last_reported over the current spell;
  * the state is the last observation; the bike is free when that
    observation is in the feed's last snapshot.

All of it is windows partitioned by (feed_id, system_id, bike_id): the input
is already hash-partitioned by that key, so no further shuffle is needed and
no snapshot loop runs on the driver.  A bike's partition holds at most one
row per snapshot of its feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.durations import seconds_between
from velotide.schemas import ATTRIBUTES, BIKE_KEY, STATE_COLUMNS, TRIP_COLUMNS


def _bike_window():
    return Window.partitionBy(*BIKE_KEY).orderBy("system_update_time")


def annotate(accepted: DataFrame, spell_value: str = "last_reported") -> DataFrame:
    """Add the per-bike sequence columns used by trips, spells and state.

    next_seen, next_reported, next_lat, next_lon: the bike's next observation.
    prev_reported: last_reported of its previous observation (NULL for the first).
    prev_next_time: next_time of its previous observation.
    spell_id: number of the spell the observation belongs to.
    spell_min_reported: least `spell_value` of the spell so far (normally
    last_reported; incremental tracking passes a column in which a seed row
    carries its stored free-since instead).
    """
    w = _bike_window()
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = (accepted
           .withColumn("next_seen", F.lead("system_update_time").over(w))
           .withColumn("next_reported", F.lead("last_reported").over(w))
           .withColumn("next_lat", F.lead("lat").over(w))
           .withColumn("next_lon", F.lead("lon").over(w))
           .withColumn("prev_reported", F.lag("last_reported").over(w))
           .withColumn("prev_next_time", F.lag("next_time").over(w)))
    starts = seq.withColumn(
        "_starts_spell",
        F.when(F.col("prev_next_time").isNull()
               | (F.col("prev_next_time") != F.col("system_update_time")), 1).otherwise(0))
    spells = starts.withColumn("spell_id", F.sum("_starts_spell").over(so_far))
    # Later spells sort first, so the least so far belongs to the current one, and
    # the rows need not be sorted anew by spell.
    value = F.col(spell_value)
    least = F.min(F.struct((-F.col("spell_id")).alias("spell"), value.isNull().alias("none"), value.alias("value"))).over(so_far)
    return spells.withColumn("spell_min_reported", least["value"]).drop("_starts_spell")


def departs_after() -> Column:
    """True for an observation after which the bike is absent from the next
    snapshot of its feed."""
    return (F.col("next_time").isNotNull()
            & (F.col("next_seen").isNull() | (F.col("next_seen") != F.col("next_time"))))


def trips(annotated: DataFrame) -> DataFrame:
    """Every trip: one per departure, ended by the bike's next observation."""
    return (annotated.where(departs_after())
            .select("feed_id", "system_id", "bike_id",
                    F.col("last_reported").alias("start_time"),
                    F.col("next_reported").alias("end_time"),
                    F.col("lat").alias("start_lat"), F.col("lon").alias("start_lon"),
                    F.col("next_lat").alias("end_lat"), F.col("next_lon").alias("end_lon"),
                    "pricing_plan_id"))


def state(annotated: DataFrame) -> DataFrame:
    """One row per bike ever seen: its last observation's values, whether the
    feed's last snapshot lists it, and since when it has been listed."""
    last = annotated.where(F.col("next_seen").isNull())
    is_free = F.col("next_time").isNull()
    return last.select(*BIKE_KEY, *ATTRIBUTES,
                       is_free.alias("is_free"),
                       F.when(is_free, F.col("spell_min_reported")).alias("free_state_start"))


def spells(annotated: DataFrame) -> DataFrame:
    """Islands of presence: one row per unbroken run of a bike in consecutive
    snapshots of its feed."""
    return (annotated.groupBy(*BIKE_KEY, "spell_id")
            .agg(F.min("system_update_time").alias("first_seen"),
                 F.max("system_update_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("n_snapshots"),
                 F.min("last_reported").alias("min_last_reported"),
                 F.max(F.when(F.col("next_seen").isNull() & F.col("next_time").isNull(), 1)
                       .otherwise(0)).alias("_open"))
            .select(*BIKE_KEY, "first_seen", "last_seen", "n_snapshots", "min_last_reported",
                    (F.col("_open") == 1).alias("open")))


def clock_regressions(annotated: DataFrame) -> DataFrame:
    """Observations whose last_reported is earlier than the bike's previous one."""
    return (annotated.where(F.col("last_reported") < F.col("prev_reported"))
            .select(*BIKE_KEY, "system_update_time",
                    F.col("prev_reported").alias("previous_reported"), "last_reported",
                    seconds_between("last_reported", "prev_reported").alias("back_seconds")))


def trips_with_metrics(trip_rows: DataFrame) -> DataFrame:
    """Trips with distance_km, duration_seconds and duration_text."""
    from velotide.functions.durations import duration_text
    from velotide.functions.geo import trip_km
    secs = seconds_between("start_time", "end_time")
    return trip_rows.select(*TRIP_COLUMNS, trip_km().alias("distance_km"),
                            secs.alias("duration_seconds"),
                            duration_text(secs).alias("duration_text"))


def latest_trip(trip_rows: DataFrame) -> DataFrame:
    """Per bike, its trip with the greatest start_time; among equal starts the
    open one, else the one with the greatest end_time.

    A single aggregation with max_by over a composite ordering key: partial
    aggregation keeps one candidate per bike per partition before the shuffle.
    """
    order = F.struct(F.col("start_time"), F.col("end_time").isNull().alias("_open"),
                     F.col("end_time"))
    best = F.max_by(F.struct(*[c for c in TRIP_COLUMNS if c not in BIKE_KEY]), order)
    return (trip_rows.groupBy(*BIKE_KEY).agg(best.alias("_t"))
            .select(*BIKE_KEY, *[F.col("_t." + c).alias(c) for c in TRIP_COLUMNS if c not in BIKE_KEY]))

