"""History over the archive followed by the landed documents, in one pass.

The documents continue the archive: a document is accepted only when newer
than its feed's last accepted archive snapshot (the archive's marks seed
the acceptance), and each feed's timeline is the archive timeline followed
by the accepted document snapshots.  This is the batch form of tracking
seeded from the archive; streaming tracking must reach the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotide.operators import history, usage, validation
from velotide.plans.feeds import DocumentView
from velotide.schemas import OBSERVATION_COLUMNS, STATE_COLUMNS, TRIP_COLUMNS
from velotide.session import materialize
from velotide.sources.tables import feed_documents, feed_registry, sightings

WEEK_END = "2026-12-08 00:00:00"
WEEK_HOURS = 168.0


class CombinedHistory:
    def __init__(self, spark: SparkSession, data_dir: str, with_archive: bool = True):
        docs = feed_documents(spark, data_dir)
        parts, snaps, marks = [], [], None
        if with_archive:
            arch = validation.ArchiveView(sightings(spark, data_dir))
            # Stored, as the archive is judged whole for it and several steps use it.
            known = materialize(arch.timeline, "timeline")
            parts.append(validation.join_timeline(arch.rows, known).select(*OBSERVATION_COLUMNS))
            snaps.append(known.select("feed_id", "system_update_time"))
            marks = known.groupBy("feed_id").agg(
                F.unix_seconds(F.max("system_update_time")).alias("mark"))
        view = DocumentView(docs, marks)
        # Stored, so that no later filter on these rows has the bodies parsed in the scan's few tasks.
        loaded = view.observations(feed_registry(spark, data_dir)).select(*OBSERVATION_COLUMNS)
        parts.append(materialize(loaded, "observations"))
        snaps.append(view.accepted.select("feed_id", "system_update_time"))
        obs, snapshots = parts[0], snaps[0]
        for p in parts[1:]:
            obs = obs.unionByName(p)
        for s in snaps[1:]:
            snapshots = snapshots.unionByName(s)
        w = Window.partitionBy("feed_id").orderBy("system_update_time")
        timeline = snapshots.select("feed_id", "system_update_time",
                                    F.lead("system_update_time").over(w).alias("next_time"))
        self.annotated = history.annotate(validation.join_timeline(obs, timeline))

    def state(self) -> DataFrame:
        return history.state(self.annotated).select(*STATE_COLUMNS)

    def trips(self) -> DataFrame:
        return history.trips(self.annotated).select(*TRIP_COLUMNS)


def weekly_usage_by_bike(spark: SparkSession, data_dir: str, now=WEEK_END,
                         hour_window=WEEK_HOURS) -> DataFrame:
    """Per-bike usage over the whole week, archive and documents together."""
    trips = CombinedHistory(spark, data_dir).trips()
    return usage.most_travelled_first(usage.usage_by_bike(usage.closed_since(trips, now, hour_window)))


def combined_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state over archive and documents, one pass."""
    return CombinedHistory(spark, data_dir).state()


def document_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state over the documents alone, one pass."""
    return CombinedHistory(spark, data_dir, with_archive=False).state()
