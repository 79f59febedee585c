"""Operational reports over the document ingest log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.durations import seconds_between


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def feed_health(log: DataFrame) -> DataFrame:
    """Per feed: n_docs, n_accepted, n_rejected, n_not_newer, the largest gap
    between consecutive accepted snapshots and the largest update-to-fetch
    delay of accepted documents (whole seconds)."""
    accepted = log.where(F.col("status") == "accepted")
    w = Window.partitionBy("feed_id").orderBy("system_update_time")
    gaps = (accepted.select("feed_id", seconds_between(F.lag("system_update_time").over(w),
                                                       F.col("system_update_time")).alias("gap"))
            .groupBy("feed_id").agg(F.max("gap").alias("max_gap_seconds")))
    counts = log.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_docs"),
        _count_if(F.col("status") == "accepted").alias("n_accepted"),
        _count_if(F.col("status") == "rejected").alias("n_rejected"),
        _count_if(F.col("status") == "not_newer").alias("n_not_newer"),
        F.max(F.when(F.col("status") == "accepted",
                     seconds_between("system_update_time", "fetched_at"))).alias("max_delay_seconds"))
    return (counts.join(gaps, "feed_id", "left")
            .select("feed_id", "n_docs", "n_accepted", "n_rejected", "n_not_newer",
                    F.col("max_gap_seconds").cast("long"), F.col("max_delay_seconds").cast("long")))


def fetch_delay_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed, over documents with a snapshot time (repeats included): count,
    approximate p50 and p95 delay, exact maximum."""
    d = log.where(F.col("system_update_time").isNotNull()).select(
        "feed_id", seconds_between("system_update_time", "fetched_at").alias("delay"))
    return (d.groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("_q"),
                 F.max("delay").alias("max_delay"))
            .select("feed_id", "n_docs", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p95"), F.col("max_delay").cast("long")))
