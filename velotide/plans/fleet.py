"""Jobs that keep stored fleet tables up to date.

Each job writes its tables as one version of a `BatchStore`: readers see all
of a version or none of it, also after an interrupted run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotide.functions.durations import instant
from velotide.operators import history, pricing, release, validation
from velotide.plans.archive import archive_view, trips_from_history
from velotide.plans.feeds import document_view
from velotide.schemas import BIKE_KEY, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, SNAPSHOT_KEY, TRIP_COLUMNS, TRIP_SCHEMA
from velotide.session import materialize, scratch_path
from velotide.sources import documents, registry
from velotide.sources.tables import feed_registry, read_table, sightings
from velotide.streaming.ingest import MARK_SCHEMA
from velotide.streaming.store import BatchStore
from velotide.streaming.tracking import FleetTables

APPLIED_SCHEMA = T.StructType([OBSERVATION_SCHEMA[c] for c in SNAPSHOT_KEY])

# Snapshots before this time are loaded first, the later ones by an update.
FIRST_LOAD_BEFORE = "2026-12-06 00:00:01"
# When the nightly updates ran.
NIGHTS = [f"2026-12-{day:02d} 00:00:00" for day in range(2, 8)]


def with_timeline(observations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Observations of the given snapshots with their feed's next one."""
    w = Window.partitionBy("feed_id").orderBy("system_update_time")
    timeline = snapshots.select(*SNAPSHOT_KEY, F.lead("system_update_time").over(w).alias("next_time"))
    return validation.join_timeline(observations, timeline)


def new_sightings(archive: DataFrame, marks: DataFrame) -> DataFrame | None:
    """Rows of snapshots above their feed's mark; None if there are none.

    Two narrow columns tell when the first new snapshot was taken, so the scan
    of all others skips what earlier runs have applied.  The marks, one row per
    feed, go to the rows.
    """
    known = marks.select("feed_id", F.timestamp_seconds("mark").alias("_mark"))

    def above(rows: DataFrame) -> DataFrame:
        new = F.col("_mark").isNull() | (F.col("system_update_time") > F.col("_mark"))
        return rows.join(F.broadcast(known), "feed_id", "left").where(new).drop("_mark")

    first = above(archive.select(*SNAPSHOT_KEY)).agg(F.min(F.unix_micros("system_update_time"))).first()[0]
    return None if first is None else above(archive.where(F.col("system_update_time") >= F.timestamp_micros(F.lit(first))))


def update_fleet(fleet: FleetTables, archive: DataFrame) -> int | None:
    """Apply the accepted snapshots that no earlier run has applied to state
    and trips, as one new version; returns it, or None if nothing is new.

    The new observations wait in a staging folder of their own, which goes when
    they are applied; what an interrupted run leaves there is staged again.
    """
    store = fleet.store
    marks = store.latest("marks", MARK_SCHEMA)
    rows = new_sightings(archive, marks)
    if rows is None:
        return None
    version = max(store.committed(), default=-1) + 1
    store.retire("marks")
    # A bike's rows are much alike: side by side they take little space, here and when dealt again.
    accepted = validation.accepted_sightings(rows).sortWithinPartitions(*BIKE_KEY, "system_update_time")
    store.write(accepted, "staging", version)
    staged = store.read("staging", OBSERVATION_SCHEMA, [version])
    store.write(staged.select(*SNAPSHOT_KEY).distinct(), "applied", version)
    snapshots = store.read("applied", APPLIED_SCHEMA, [version])
    changed = not snapshots.isEmpty()
    if changed:
        fleet.apply(staged, snapshots, marks, version)
        new_marks = snapshots.select("feed_id", F.unix_seconds("system_update_time").alias("mark"))
        store.write(marks.unionByName(new_marks).groupBy("feed_id").agg(F.max("mark").alias("mark")), "marks", version)
        store.commit(version)
    store.remove("staging", version)
    return version if changed else None


def stored_fleet(fleet: FleetTables) -> DataFrame:
    """State of every bike with its closed trips counted and its open trip."""
    trips = fleet.trips().groupBy(*BIKE_KEY).agg(
        F.count("end_time").alias("n_closed_trips"),
        F.max(F.when(F.col("end_time").isNull(), F.col("start_time"))).alias("open_trip_start"))
    return fleet.state().join(trips, BIKE_KEY, "left").select(
        *BIKE_KEY, "is_free", "free_state_start", "last_reported",
        F.coalesce("n_closed_trips", F.lit(0)).alias("n_closed_trips"), "open_trip_start")


def before(archive: DataFrame, time) -> DataFrame:
    return archive.where(F.col("system_update_time") < instant(time))


def commit_fleet_update(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring stored state and trips up to the archive's end in one commit.

    Given the `root` of earlier runs, only snapshots that arrived since are read.
    """
    fleet = FleetTables(BatchStore(spark, root or scratch_path(spark, "fleet")))
    archive = sightings(spark, data_dir)
    if not fleet.store.committed():
        update_fleet(fleet, before(archive, FIRST_LOAD_BEFORE))
    update_fleet(fleet, archive)
    return stored_fleet(fleet)


def fleet_report(fleet: FleetTables, run_at, version: int | None) -> DataFrame:
    """What a run applied for each feed, and the bikes and trips stored since."""
    bikes = fleet.state().groupBy("feed_id").agg(F.count("*").alias("n_bikes"), F.count_if("is_free").alias("n_free"))
    trips = fleet.trips().groupBy("feed_id").agg(
        F.count("end_time").alias("n_closed"), F.count_if(F.col("end_time").isNull()).alias("n_open"))
    applied = fleet.store.read("applied", APPLIED_SCHEMA, [] if version is None else [version])
    applied = applied.groupBy("feed_id").agg(F.count("*").alias("n_applied"))
    counts = bikes.join(trips, "feed_id", "left").join(applied, "feed_id", "left")
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return counts.select(instant(run_at).alias("run_at"), "feed_id", none("n_applied"), "n_bikes", "n_free",
                         none("n_closed"), none("n_open"))


def regular_fleet_updates(spark: SparkSession, data_dir: str, root: str | None = None, nights=NIGHTS) -> DataFrame:
    """Update the stored fleet night after night, and report each run per feed."""
    fleet = FleetTables(BatchStore(spark, root or scratch_path(spark, "fleet")))
    archive, reports = sightings(spark, data_dir), []
    for night in nights:
        version = update_fleet(fleet, before(archive, night))
        reports.append(materialize(fleet_report(fleet, night, version), "fleet-report"))
    return reduce(DataFrame.unionByName, reports)


def publish_rotated_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The archive for the public: bike ids change after every trip.

    The ids are kept under `root`, which must stay private; spells still open
    at the end of one run keep their id in the next run with the same root.
    """
    store = BatchStore(spark, root or scratch_path(spark, "public-ids"))
    # Stored, as both the ids and the public rows come from it.
    annotated = materialize(release.private_rows(history.annotate(archive_view(spark, data_dir).accepted)), "spells")
    version = max(store.committed(), default=-1) + 1
    store.write(release.spell_ids(annotated, store.latest("ids", release.SPELL_ID_SCHEMA)), "ids", version)
    store.commit(version)
    return release.publishable(annotated, store.latest("ids", release.SPELL_ID_SCHEMA))


def revenue_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each bike earned: closed trips charged by the prices of their time."""
    lists = pricing.price_lists(read_table(spark, data_dir, "plan_documents"), read_table(spark, data_dir, "plan_feeds"))
    reports = sightings(spark, data_dir)
    first, last = (reports.agg(f("last_reported")).scalar() for f in (F.min, F.max))
    closed = trips_from_history(spark, data_dir).where(F.col("end_time").isNotNull())
    return pricing.revenue_by_bike(closed, lists, first, last)


def load_pricing_plans(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Price history: each plan's terms with the period in which they were in force.

    The periods go to the table that each price feed names, bodies that are not
    JSON to `quarantine`; both are replaced in one commit, as a late list can
    split a period.
    """
    store = BatchStore(spark, root or scratch_path(spark, "prices"))
    landed, feeds = read_table(spark, data_dir, "plan_documents"), read_table(spark, data_dir, "plan_feeds")
    version = max(store.committed(), default=-1) + 1
    lists = pricing.in_order(pricing.received_lists(landed).where("plans is not null"), feeds)
    periods = materialize(pricing.price_periods(lists), "price-periods")
    tables = sorted(r.target_table for r in feeds.select("target_table").distinct().collect())
    for table in tables:
        store.retire(table)
        own = feeds.where(F.col("target_table") == table).select("bike_feed_id")
        store.write(periods.join(own, "bike_feed_id", "left_semi"), table, version)
    store.retire("quarantine")
    store.write(landed.where(~documents.is_json(F.col("body"))), "quarantine", version)
    store.commit(version)
    stored = [store.read(table, periods.schema, [version]) for table in tables]
    return reduce(DataFrame.unionByName, stored, periods.limit(0))


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows to remove from `old` and to add to it to get `new`, repeated rows
    by number, in one grouping of both."""
    both = old.withColumn("n", F.lit(-1)).unionByName(new.withColumn("n", F.lit(1)))
    net = both.groupBy(*old.columns).agg(F.sum("n").alias("n")).where("n != 0")
    change = F.when(F.col("n") < 0, "removed").otherwise("added")
    return net.select(*old.columns, F.explode(F.array_repeat(change, F.abs("n").cast("int"))).alias("change"))


def backfill_late_documents(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Trips to correct once late documents take their place in time.

    Only feeds with late documents are looked at.  Their trips are replaced by
    the corrected ones as one new version under `root`.
    """
    view = document_view(spark, data_dir)
    valid = documents.accept_newer(view.verdicts).where("reason is null")
    # The first arrival of each snapshot; if that came late, so did its repeats.
    chosen = valid.groupBy(*SNAPSHOT_KEY).agg(F.min("doc_id").alias("doc_id"), F.bool_or("accepted").alias("in_time"))
    late = chosen.where("not in_time").select("feed_id").distinct()
    chosen = materialize(chosen.join(late, "feed_id", "left_semi"), "snapshots")
    rows = registry.observations(view.parsed, chosen, registry.feed_configs(feed_registry(spark, data_dir)))
    rows = materialize(rows.select(*OBSERVATION_COLUMNS), "observations")
    store = BatchStore(spark, root or scratch_path(spark, "backfill"))
    before = max(store.committed(), default=-1) + 1
    for version, snapshots in ((before, chosen.where("in_time")), (before + 1, chosen)):
        trips = history.trips(history.annotate(with_timeline(rows, snapshots)))
        store.write(trips.select(*TRIP_COLUMNS), "trips", version)
        store.commit(version)
    return difference(*(store.read("trips", TRIP_SCHEMA, [v]) for v in (before, before + 1)))
