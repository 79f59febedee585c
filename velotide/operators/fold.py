"""The per-snapshot update run as a fold over each bike's observations.

This is the iterative form of `history`: observations are applied in time
order, and each step sees only what came before it.  What happened to a bike
over a stretch of time is summed up in a *stretch*: its first and last
observation, since when it has been free, and its trips so far.  Two stretches
in a row combine into one, in whatever grouping:

  * if the first ends at the snapshot before the one with which the second
    begins, the bike stayed, and its free-since carries over;
  * else it was away, and the return closes a trip.

A single observation is a stretch too.  So each bike's days are folded one by
one, and then joined, by Spark's own aggregations; no group holds more than the
observations of a day or the days of a bike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotide.schemas import ATTRIBUTES, BIKE_KEY, STATE_COLUMNS, TRIP_COLUMNS

TRIP_VALUES = [c for c in TRIP_COLUMNS if c not in BIKE_KEY]


def _trip(left: Column, back: Column | None = None) -> Column:
    """The trip that begins after one observation and ends at another, if any."""
    end = {"end_time": ("last_reported", "timestamp"), "end_lat": ("lat", "float"), "end_lon": ("lon", "float")}
    start = {"start_time": "last_reported", "start_lat": "lat", "start_lon": "lon", "pricing_plan_id": "pricing_plan_id"}
    return F.struct(*[
        (left[start[c]] if c in start else F.lit(None).cast(end[c][1]) if back is None else back[end[c][0]]).alias(c)
        for c in TRIP_VALUES])


def _stretch(begun: Column, first: Column, last: Column, since: Column, stayed: Column, trips: Column) -> Column:
    """begun: time of the first observation; stayed: whether the bike never left."""
    return F.struct(begun.alias("begun"), first.alias("first"), last.alias("last"), since.alias("since"),
                    stayed.alias("stayed"), trips.alias("trips"))


def observed() -> Column:
    """An observation as a stretch of its own."""
    seen = F.struct(*ATTRIBUTES, "next_time")
    no_trips = F.filter(F.array(_trip(seen)), lambda trip: F.lit(False))
    return _stretch(F.col("system_update_time"), seen, seen, F.col("last_reported"), F.lit(True), no_trips)


def joined(a: Column, b: Column) -> Column:
    """Stretch a followed by stretch b."""
    stayed = F.coalesce(a["last"]["next_time"] == b["begun"], F.lit(False))
    between = F.when(stayed, F.slice(b["trips"], 1, 0)).otherwise(F.array(_trip(a["last"], b["first"])))
    return _stretch(a["begun"], a["first"], b["last"],
                    F.when(stayed & b["stayed"], F.least(a["since"], b["since"])).otherwise(b["since"]),
                    stayed & a["stayed"] & b["stayed"], F.concat(a["trips"], between, b["trips"]))


def _joined_in_order(stretches: str) -> Column:
    """All stretches of a group, by time, as one."""
    return F.aggregate(F.slice(stretches, 2, F.size(stretches)), F.col(stretches)[0], joined)


def fold(accepted: DataFrame) -> DataFrame:
    """One row per bike with the stretch of all its observations (with
    next_time, the feed's next snapshot)."""
    rows = accepted.repartition(*BIKE_KEY).select(*BIKE_KEY, F.to_date("system_update_time").alias("day"), observed().alias("s"))
    days = rows.groupBy(*BIKE_KEY, "day").agg(F.sort_array(F.collect_list("s")).alias("s")).select(
        *BIKE_KEY, _joined_in_order("s").alias("s"))
    return days.groupBy(*BIKE_KEY).agg(F.sort_array(F.collect_list("s")).alias("s")).select(
        *BIKE_KEY, _joined_in_order("s").alias("s"))


def fold_state(folded: DataFrame) -> DataFrame:
    """The last values of every bike; it is free if no snapshot came after."""
    free = F.col("s.last.next_time").isNull()
    return folded.select(*BIKE_KEY, *[f"s.last.{c}" for c in ATTRIBUTES], free.alias("is_free"),
                         F.when(free, F.col("s.since")).alias("free_state_start")).select(*STATE_COLUMNS)


def fold_trips(folded: DataFrame) -> DataFrame:
    """All trips; a bike missing from the snapshot after its last observation
    is on an open one."""
    last = F.col("s.last")
    still_out = F.when(last["next_time"].isNotNull(), F.array(_trip(last))).otherwise(F.slice("s.trips", 1, 0))
    return folded.select(*BIKE_KEY, F.inline(F.concat("s.trips", still_out))).select(*TRIP_COLUMNS)
