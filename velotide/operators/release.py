"""Public ids for bikes that change after every trip.

A bike's id must not let anyone follow it from trip to trip.  Each spell of
presence gets an id drawn at random, which nothing about the bike determines.
"""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotide.schemas import BIKE_KEY, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA

#: Columns that name the bike and are not published.
PRIVATE = ["bike_id", "rental_uri_android", "rental_uri_ios"]

SPELL_ID_SCHEMA = T.StructType(
    [OBSERVATION_SCHEMA[c] for c in BIKE_KEY]
    + [T.StructField("spell_id", T.LongType()), T.StructField("last_seen", T.TimestampType()),
       T.StructField("open", T.BooleanType()), T.StructField("public_id", T.StringType())])


@F.pandas_udf(T.StringType())
def random_id(rows: pd.Series) -> pd.Series:
    """128 random bits for each row, from the system's secure source."""
    return pd.Series([secrets.token_hex(16) for _ in range(len(rows))], dtype=object)


def spell_ids(annotated: DataFrame, earlier: DataFrame) -> DataFrame:
    """One row per spell with its public id.  A spell that was open in
    `earlier`, the ids of the run before, keeps its id.

    Ids differ each time this is computed: store the result before using it.
    """
    spells = annotated.groupBy(*BIKE_KEY, "spell_id").agg(
        F.min("system_update_time").alias("first_seen"), F.max("system_update_time").alias("last_seen"),
        F.bool_or(F.col("next_time").isNull()).alias("open"))
    known = earlier.where("open").select(*BIKE_KEY, F.col("last_seen").alias("known_at"), F.col("public_id").alias("known_id"))
    same = [F.col(f"s.{c}") == F.col(f"k.{c}") for c in BIKE_KEY]
    met = spells.alias("s").join(known.alias("k"), [*same, F.col("known_at").between(F.col("first_seen"), F.col("last_seen"))], "left")
    drawn = met.select("s.*", "known_id", random_id.asNondeterministic()(F.col("spell_id")).alias("drawn"))
    return drawn.select(*BIKE_KEY, F.col("spell_id").cast("long"), "last_seen", "open",
                        F.coalesce("known_id", "drawn").alias("public_id"))


def private_rows(annotated: DataFrame) -> DataFrame:
    """What the functions here need of annotated observations."""
    return annotated.select(*[c for c in OBSERVATION_COLUMNS if c == "bike_id" or c not in PRIVATE], "next_time", "spell_id")


def publishable(annotated: DataFrame, ids: DataFrame) -> DataFrame:
    """The observations under their spell's public id."""
    columns = ["public_id" if c == "bike_id" else c for c in OBSERVATION_COLUMNS if c == "bike_id" or c not in PRIVATE]
    return annotated.join(ids.select(*BIKE_KEY, "spell_id", "public_id"), [*BIKE_KEY, "spell_id"]).select(*columns)
