"""Splits a corpus into shards of nearly equal size that keep copies together.

Texts fall into ordered atomic groups by their hash, so equal texts share
one.  A binary search finds the smallest capacity for which filling shards
group by group needs no more shards than asked for; the cuts lie there.  The
driver only sees the group sizes, whose number is fixed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import fresh, read_table, text_hashes

#: Atomic groups; many times the shards, so that one group weighs little.
GROUPS = 1 << 16
#: Parts of a shard in which rows are numbered independently.
SECTIONS = 256
#: Bytes counted for each row besides its text.
ROW_BYTES = 16


def fill(sizes_before: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """First group of each shard when each takes all that fits, or None if
    that needs more shards.  sizes_before: total size before each group, and
    of all at the end."""
    cuts, last = [0], len(sizes_before) - 1
    while True:
        end = int(np.searchsorted(sizes_before, sizes_before[cuts[-1]] + capacity, "right")) - 1
        if end >= last:
            return cuts
        if end == cuts[-1] or len(cuts) == shards:
            return None
        cuts.append(end)


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Where to cut ordered groups into at most `shards` runs whose largest is
    as small as can be."""
    before = np.append(0, np.cumsum(sizes))
    low, high = int(sizes.max(initial=0)), int(before[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(before, middle, shards) else (middle + 1, high)
    return fill(before, low, shards)


def assign_shards(df: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """df with `size` (UTF-8 bytes and ROW_BYTES), `shard` and `slot`.

    Equal texts share a shard.  Slots number the rows of a shard from 0
    without gaps.  Null texts have no bytes and stay with empty texts.  Later
    shards are empty if there are too few groups.  Columns of df with these
    names are replaced.
    """
    hashed = text_hashes(F.col(f"`{text}`"))[0]
    df = df.withColumn("size", F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long") + ROW_BYTES)
    group, section, offset = (fresh(df, c) for c in ("group", "section", "offset"))
    df = df.drop("shard", "slot").withColumn(group, F.shiftrightunsigned(hashed, 64 - GROUPS.bit_length() + 1).cast("int"))
    totals = df.groupBy(group).agg(F.sum("size").alias("s")).toPandas()  # GROUPS rows at most
    sizes = np.zeros(GROUPS, np.int64)
    sizes[totals[group]] = totals.s
    places = np.searchsorted(minimax_cuts(sizes, shards), np.arange(GROUPS), "right") - 1
    table = df.sparkSession.createDataFrame(list(enumerate(places.tolist())), f"{group} int, shard int")
    df = df.join(F.broadcast(table), group).drop(group)

    # Rows are numbered within sections and moved up by the rows of the sections before.
    others = [F.col(f"`{c}`") for c, kind in df.dtypes if c != text and not kind.startswith(("map", "variant"))]
    df = df.withColumn(section, F.pmod(F.xxhash64(*others, hashed), F.lit(SECTIONS)).cast("int"))
    counts = df.groupBy("shard", section).agg(F.count("*").alias(offset))  # shards * SECTIONS rows at most
    ahead = Window.partitionBy("shard").orderBy(section).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(offset, F.coalesce(F.sum(offset).over(ahead), F.lit(0)))
    within = Window.partitionBy("shard", section).orderBy(hashed)
    numbered = df.withColumn("slot", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(counts), ["shard", section])
            .withColumn("slot", (F.col("slot") + F.col(offset)).cast("long")).drop(section, offset))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Shard and place of every document, for a training run that reads shards
    of equal size in parallel."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
