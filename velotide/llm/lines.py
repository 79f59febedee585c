"""Removes boilerplate lines: lines that stand on many different sites.

Each line hash gets a HyperLogLog sketch of its sites; sketches merge as Spark
aggregates, so a line on every page costs no more than a rare one.  Only
lines whose estimate comes near the limit are counted exactly.

A text that many sites have copied word for word counts for one site only, so
that copying it does not turn its own lines into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import materialize
from .common import fresh, read_table, text_hashes

#: Sites from which a line is boilerplate.
SITES = 10
#: Lines are counted exactly if their estimate is within this share of SITES;
#: several times the sketches' error.
MARGIN = 0.3


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def boilerplate(texts: DataFrame, sites: int) -> DataFrame:
    """The hashes of lines on at least so many sites.

    texts: the `site` and line hashes (`lines`) of each distinct text.
    """
    lines = texts.where("site is not null").select("site", F.explode("lines").alias("line"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 10)).alias("n"))
    spread = materialize(spread.where(F.col("n") >= sites * (1 - MARGIN)), "line-spread")
    near = spread.where(F.col("n") < sites * (1 + MARGIN)).select("line")
    counted = lines.join(near, "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("n"))
    return spread.where(F.col("n") >= sites * (1 + MARGIN)).select("line").union(counted.where(F.col("n") >= sites).select("line"))


def remove_boilerplate(df: DataFrame, text: str = "text", site: str = "source", sites: int = SITES) -> DataFrame:
    """df without boilerplate lines; `n_removed_lines` counts them.

    Lines are compared without the spaces around them; lines without a word
    stay.  All copies of one text count for one of their sites, the least.  A null
    site counts as no site; null texts stay null.  Repeated rows lose the same
    lines.  A column of df named n_removed_lines is replaced.
    """
    k1, k2, found = (fresh(df, c) for c in ("k1", "k2", "found"))
    first, second = text_hashes(F.col(f"`{text}`"))
    keyed = df.withColumns({k1: first, k2: second})
    split = F.split(F.col(f"`{text}`"), "\n")
    hashes = F.array_distinct(F.transform(F.filter(split, has_word), line_hash))
    texts = keyed.select(F.col(k1), F.col(k2), F.col(f"`{site}`").alias("site"), hashes.alias("lines")).groupBy(k1, k2).agg(
        F.min("site").alias("site"), F.first("lines", ignorenulls=True).alias("lines"))
    texts = materialize(texts, "text-lines")
    found_in = (texts.select(k1, k2, F.explode("lines").alias("line")).join(boilerplate(texts, sites), "line", "left_semi")
                .groupBy(k1, k2).agg(F.collect_list("line").alias(found)))

    kept = F.filter(split, lambda line: ~(has_word(line) & F.array_contains(found, line_hash(line))))
    new = F.array_join(kept, "\n")
    strip = F.col(found).isNotNull()
    columns = [c for c in df.columns if c.lower() != "n_removed_lines"]
    return (keyed.join(found_in, [k1, k2], "left")
            .select(*[F.when(strip, new).otherwise(F.col(f"`{c}`")).alias(c) if c == text else F.col(f"`{c}`") for c in columns],
                    F.when(strip, F.size(split) - F.size(kept)).otherwise(0).cast("long").alias("n_removed_lines")))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return remove_boilerplate(read_table(spark, sf_dir, "documents").select("doc_id", "source", "text"))
