"""Jobs over the observation archive (bike_sightings).

Each job takes (spark, data_dir) and returns a lazy DataFrame; nothing is
collected.  They share one construction: `ArchiveView` de-duplicates and
validates the archive with a single shuffle keyed by bike, derives the
snapshot timeline from per-snapshot aggregates, and attaches it to the
observations; `history.annotate` then computes every per-bike sequence
column with windows over that same partitioning.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.functions.geo import DEFAULT_POINT
from velotide.operators import analytics, history, search, tracking, usage, validation
from velotide.schemas import OBSERVATION_COLUMNS, OBSERVATION_KEY, STATE_COLUMNS, TRIP_COLUMNS
from velotide.sources.tables import parameterised_query, sightings

# The instant the archive's reports are evaluated at, and the look-back used
# by the statistics page by default.
ARCHIVE_NOW = "2026-12-07 00:00:00"
DEFAULT_HOUR_WINDOW = 24.0
# Time-travel instant and staging mark used by the archive's examples.
STATE_AS_OF = "2026-12-04 12:00:00"
PENDING_MARK = "2026-12-06 00:00:00"


def archive_view(spark: SparkSession, data_dir: str) -> validation.ArchiveView:
    return validation.ArchiveView(sightings(spark, data_dir))


def accepted_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of every snapshot without a conflicting bike."""
    return archive_view(spark, data_dir).accepted_rows()


def rejected_sighting_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots rejected for listing one bike with different values."""
    return validation.rejected_snapshots(sightings(spark, data_dir))


def duplicate_sighting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys listed more than once, with row and version counts."""
    return validation.duplicate_keys(sightings(spark, data_dir).select(*OBSERVATION_COLUMNS),
                                     OBSERVATION_KEY)


def snapshot_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted snapshots per feed with the next snapshot time and bike count."""
    return archive_view(spark, data_dir).timeline.select(
        "feed_id", "system_update_time", "next_time", F.col("n_bikes").cast("long"))


def annotated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.annotate(archive_view(spark, data_dir).accepted)


# Trips of one system that start in a time range, bounds and system bound by name.
SYSTEM_TRIPS_QUERY = """
SELECT * FROM trips WHERE start_time >= :since AND start_time < :until AND system_id = :system
"""


def parameterised_trip_query(spark: SparkSession, data_dir: str, sql: str = SYSTEM_TRIPS_QUERY, **values) -> DataFrame:
    """Run SQL text over the trips table, its values bound apart from the text."""
    defaults = {"system": "metrovelo", "since": datetime(2026, 12, 3, tzinfo=timezone.utc),
                "until": datetime(2026, 12, 4, tzinfo=timezone.utc)} if sql == SYSTEM_TRIPS_QUERY else {}
    return parameterised_query(spark, sql, {"trips": trips_from_history(spark, data_dir)}, defaults | values)


def trips_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip inferred from gaps in each bike's presence, open ones included."""
    return history.trips(annotated_history(spark, data_dir)).select(*TRIP_COLUMNS)


def fleet_state_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every bike ever seen in the archive."""
    return history.state(annotated_history(spark, data_dir)).select(*STATE_COLUMNS)


def bike_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of a bike being listed in consecutive snapshots."""
    return history.spells(annotated_history(spark, data_dir))


def snapshot_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accepted observations of one snapshot: the last accepted snapshot
    of the feed whose id sorts first.

    The feed and time are resolved first (a pass over that feed only), then
    the slice is read with both as literal filters, which reach the scan.
    """
    raw = sightings(spark, data_dir)
    feed = raw.agg(F.min("feed_id")).first()[0]
    if feed is None:
        return raw.select(*OBSERVATION_COLUMNS).limit(0)
    tl = validation.ArchiveView(raw.where(F.col("feed_id") == feed)).timeline
    t = tl.agg(F.max("system_update_time")).first()[0]
    return history_at_snapshot(raw, feed, t)


def history_at_snapshot(raw: DataFrame, feed: str, t) -> DataFrame:
    """Accepted observations of snapshot (feed, t), with pushed-down filters."""
    from velotide.functions.durations import instant
    if t is None:
        return raw.select(*OBSERVATION_COLUMNS).limit(0)
    one = raw.where((F.col("feed_id") == feed) & (F.col("system_update_time") == instant(t)))
    return validation.ArchiveView(one).accepted_rows()


def pending_sightings(spark: SparkSession, data_dir: str, mark=PENDING_MARK) -> DataFrame:
    """Observations of snapshots not yet applied, given the applied timeline
    up to `mark`: accepted snapshots after the mark, whole.

    Acceptance is decided per snapshot, so the mark filters the raw scan
    before validation.
    """
    from velotide.functions.durations import instant
    raw = sightings(spark, data_dir).where(F.col("system_update_time") > instant(mark))
    return validation.ArchiveView(raw).accepted_rows()


def state_as_of(spark: SparkSession, data_dir: str, at=STATE_AS_OF) -> DataFrame:
    """Bike state as it stood at `at`: the history job over the snapshots up
    to it (the filter reaches the scan)."""
    from velotide.functions.durations import instant
    raw = sightings(spark, data_dir).where(F.col("system_update_time") <= instant(at))
    view = validation.ArchiveView(raw)
    return history.state(history.annotate(view.accepted)).select(*STATE_COLUMNS)


def great_circle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line km of every trip (NULL while open)."""
    from velotide.functions.geo import trip_km
    return trips_from_history(spark, data_dir).select(
        "feed_id", "system_id", "bike_id", "start_time", "end_time", trip_km().alias("distance_km"))


def distance_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-trip distances in the three unit codes: K, N and the mile fallback."""
    from velotide.functions.geo import distance
    t = trips_from_history(spark, data_dir).where(F.col("end_time").isNotNull())
    args = ("start_lat", "start_lon", "end_lat", "end_lon")
    return t.select("feed_id", "system_id", "bike_id", "start_time",
                    distance(*args, units="K").alias("km"),
                    distance(*args, units="N").alias("nm"),
                    distance(*args, units="M").alias("mi"))


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with distance, signed duration seconds and duration text."""
    return history.trips_with_metrics(trips_from_history(spark, data_dir))


def closed_trips_in_window(spark: SparkSession, data_dir: str, now=ARCHIVE_NOW,
                           hour_window=DEFAULT_HOUR_WINDOW) -> DataFrame:
    """Closed trips that started strictly after now - hour_window."""
    return usage.closed_since(trips_from_history(spark, data_dir), now, hour_window)


def usage_by_bike(spark: SparkSession, data_dir: str, now=ARCHIVE_NOW,
                  hour_window=DEFAULT_HOUR_WINDOW) -> DataFrame:
    """Per-bike km, rented time and trips in the window, most travelled first."""
    t = usage.closed_since(trips_from_history(spark, data_dir), now, hour_window)
    return usage.most_travelled_first(usage.usage_by_bike(t))


def usage_total(spark: SparkSession, data_dir: str, now=ARCHIVE_NOW,
                hour_window=DEFAULT_HOUR_WINDOW) -> DataFrame:
    """Fleet-wide km, rented time and trips in the window: one row."""
    t = usage.closed_since(trips_from_history(spark, data_dir), now, hour_window)
    return usage.usage_total(usage.usage_by_bike(t))


def usage_report(spark: SparkSession, data_dir: str, now=ARCHIVE_NOW,
                 hour_window=DEFAULT_HOUR_WINDOW) -> DataFrame:
    """The statistics answer: {global, by_bikes} in one row."""
    t = usage.closed_since(trips_from_history(spark, data_dir), now, hour_window)
    return usage.usage_report(usage.usage_by_bike(t))


def available_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes that can be rented now."""
    return search.available(fleet_state_from_history(spark, data_dir))


def recently_freed_bikes(spark: SparkSession, data_dir: str, now=ARCHIVE_NOW,
                         free_since=search.DEFAULT_FREE_SINCE_MINUTES) -> DataFrame:
    """Bikes freed within the last free_since minutes."""
    return search.freed_within(fleet_state_from_history(spark, data_dir), now, free_since)


def bikes_within_radius(spark: SparkSession, data_dir: str, lat=DEFAULT_POINT[0],
                        lon=DEFAULT_POINT[1],
                        max_distance=search.DEFAULT_MAX_DISTANCE_M) -> DataFrame:
    """State rows strictly closer than max_distance metres to the point."""
    return search.within_radius(fleet_state_from_history(spark, data_dir), lat, lon, max_distance)


def nearby_free_bikes(spark: SparkSession, data_dir: str, now=ARCHIVE_NOW) -> DataFrame:
    """The free-bike search with its default parameters, nearest first."""
    return search.nearby_free_bikes(fleet_state_from_history(spark, data_dir), now)


def fleet_availability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.availability_series(accepted_sightings(spark, data_dir))


def station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.station_occupancy(accepted_sightings(spark, data_dir))


def hourly_trip_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_trip_flow(trips_from_history(spark, data_dir))


def daily_usage_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_usage_by_bike(trips_from_history(spark, data_dir))


def long_idle_bikes(spark: SparkSession, data_dir: str, now=ARCHIVE_NOW,
                    idle_hours: float = 24.0) -> DataFrame:
    return analytics.long_idle_bikes(fleet_state_from_history(spark, data_dir), now, idle_hours)


def overdue_open_trips(spark: SparkSession, data_dir: str, now=ARCHIVE_NOW,
                       limit_hours: float = 12.0) -> DataFrame:
    return analytics.overdue_open_trips(trips_from_history(spark, data_dir), now, limit_hours)


def origin_destination_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.origin_destination_grid(trips_from_history(spark, data_dir))


def ridden_distance_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance really ridden per bike, estimated from the range its battery lost."""
    return analytics.ridden_distance_by_bike(annotated_history(spark, data_dir))


def stockouts_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and at what hours an area had no bike to rent, beside its departures."""
    view = archive_view(spark, data_dir)
    return analytics.stockouts_by_cell(history.annotate(view.accepted), view.timeline)


def low_range_available_bikes(spark: SparkSession, data_dir: str,
                              threshold_m: int = 5000) -> DataFrame:
    return analytics.low_range_available(fleet_state_from_history(spark, data_dir), threshold_m)


def clock_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.clock_regressions(annotated_history(spark, data_dir))


def approx_distinct_bikes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_bikes_per_day(accepted_sightings(spark, data_dir))


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duration_quantiles(trips_from_history(spark, data_dir))


def top_bikes_by_distance(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_bikes_by_distance(trips_from_history(spark, data_dir), k)


def bike_id_rotation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = annotated_history(spark, data_dir)
    return analytics.bike_id_rotation(history.state(ann), history.trips(ann))


def sighting_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.sighting_quality(sightings(spark, data_dir))


def bike_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    view = archive_view(spark, data_dir)
    return analytics.bike_utilisation(view.accepted, view.timeline)


def snapshot_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    view = archive_view(spark, data_dir)
    return analytics.snapshot_transitions(history.annotate(view.accepted), view.timeline)


class LastSnapshotSplit:
    """The archive split at each feed's last accepted snapshot T.

    `snapshot` holds the observations of T; `prior_state` and `prior_trips`
    are the history jobs over the archive without T.  Everything stays
    partitioned by bike: T's rows are those whose next_time is NULL, and the
    prior timeline ends one snapshot earlier (a broadcast of one row per
    feed marks which next_time pointed at T).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        view = archive_view(spark, data_dir)
        acc = view.accepted
        last = F.broadcast(view.timeline.groupBy("feed_id")
                           .agg(F.max("system_update_time").alias("_last")))
        self.snapshot = acc.where(F.col("next_time").isNull()).select(*OBSERVATION_COLUMNS)
        prior = (acc.where(F.col("next_time").isNotNull()).join(last, "feed_id")
                 .withColumn("next_time", F.when(F.col("next_time") != F.col("_last"),
                                                 F.col("next_time")))
                 .drop("_last"))
        ann = history.annotate(prior)
        self.prior_state = history.state(ann).select(*STATE_COLUMNS)
        self.prior_trips = history.trips(ann).select(*TRIP_COLUMNS)


def returned_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of the last snapshot of bikes that were away: returns."""
    sp = LastSnapshotSplit(spark, data_dir)
    return tracking.returned(sp.snapshot, sp.prior_state)


def departed_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes free before the last snapshot and missing from it: departures."""
    sp = LastSnapshotSplit(spark, data_dir)
    return tracking.departed(sp.prior_state, sp.snapshot)


def close_returned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips closed by the last snapshot."""
    sp = LastSnapshotSplit(spark, data_dir)
    return tracking.close_trips(sp.prior_trips, tracking.returned(sp.snapshot, sp.prior_state))


def open_departure_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips opened by the last snapshot."""
    sp = LastSnapshotSplit(spark, data_dir)
    return tracking.open_trips(tracking.departed(sp.prior_state, sp.snapshot))


def upsert_bike_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """New state rows of the bikes listed in the last snapshot."""
    sp = LastSnapshotSplit(spark, data_dir)
    return tracking.upsert(sp.prior_state, sp.snapshot)


def mark_absent_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New state rows of known bikes missing from the last snapshot."""
    sp = LastSnapshotSplit(spark, data_dir)
    return tracking.mark_absent(sp.prior_state, sp.snapshot)


def apply_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state after applying each feed's last snapshot to the prior state."""
    sp = LastSnapshotSplit(spark, data_dir)
    state, _ = tracking.apply_snapshot(sp.prior_state, sp.prior_trips, sp.snapshot)
    return state


def apply_snapshot_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips after applying each feed's last snapshot."""
    sp = LastSnapshotSplit(spark, data_dir)
    _, trips = tracking.apply_snapshot(sp.prior_state, sp.prior_trips, sp.snapshot)
    return trips


def latest_trip_per_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bike's trip with the greatest start time."""
    return history.latest_trip(trips_from_history(spark, data_dir)).select(*TRIP_COLUMNS)


def fold_snapshots_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state from applying the archive snapshot by snapshot."""
    from velotide.operators import fold
    return fold.fold_state(fold.fold(archive_view(spark, data_dir).accepted))


def fold_snapshots_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from applying the archive snapshot by snapshot."""
    from velotide.operators import fold
    return fold.fold_trips(fold.fold(archive_view(spark, data_dir).accepted))


def distance_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed trip, km computed by the SQL-registered distance function."""
    from velotide.functions.geo import register_distance_function
    name = register_distance_function(spark, "dist")
    trips_from_history(spark, data_dir).where(F.col("end_time").isNotNull()) \
        .createOrReplaceTempView("closed_trips")
    return spark.sql(
        f"SELECT feed_id, system_id, bike_id, start_time, "
        f"{name}(start_lat, start_lon, end_lat, end_lon, 'K') AS km FROM closed_trips")


def export_search_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The free-bike search as JSON records: nulls kept, HTTP-date times."""
    from velotide.sources.sinks import search_json_records
    return search_json_records(nearby_free_bikes(spark, data_dir))


def departure_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected departures per feed, grid cell and hour of the day after the archive."""
    from velotide.operators.forecast import departure_demand_forecast as forecast
    from velotide.sources.tables import feed_registry
    view = archive_view(spark, data_dir)
    trips = history.trips(history.annotate(view.accepted))
    return forecast(trips, view.timeline, feed_registry(spark, data_dir))


def usage_report_json(spark: SparkSession, data_dir: str, now=ARCHIVE_NOW,
                      hour_window=DEFAULT_HOUR_WINDOW) -> DataFrame:
    """The statistics answer as one JSON object {global, by_bikes}, nulls kept."""
    from velotide.sources.sinks import report_json
    return report_json(usage_report(spark, data_dir, now, hour_window))


def write_search_json(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the free-bike search answer as a folder of JSON-lines files."""
    from velotide.sources.sinks import write_json_folder
    write_json_folder(export_search_json(spark, data_dir), path)
