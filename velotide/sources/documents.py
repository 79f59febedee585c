"""Feed documents: parse, validate, keep newer, flatten.

A document is one fetch of a feed: a JSON object with `last_updated` (epoch
seconds), `ttl` and `data.bikes`, the complete list of parked bikes.  Since
absence from the list means "out on a rental", a document is used whole or
not at all: one bad bike rejects the document.

Parsing uses a declared schema (`DOCUMENT_SCHEMA`).  Numeric leaves are read
as text and converted afterwards, so a number sent as a JSON string converts
when the whole text is such a number, while a value of the wrong JSON type
fails only its own field (partial results) and is then reported.

Reasons, first failing test wins:
  malformed       body is not valid JSON
  no_time         last_updated missing or not an integer
  no_bikes        data.bikes missing, not an array, or empty
  missing_value   a bike lacks a required value or it does not convert
  duplicate_bike  two bikes share (system_id, bike_id)
Loading sets documents of feeds without a registry row aside, whatever their
body, as `unregistered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.schemas import DOCUMENT_SCHEMA
from velotide.session import materialize

UNREGISTERED = "unregistered"
INTEGER_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Epoch seconds from 1970 to the end of the year 9999.
LATEST_SECOND = 253402300799

# Bike fields that must be present and non-null in every listed bike.
REQUIRED_TEXT = ["system_id", "bike_id", "vehicle_type_id", "pricing_plan_id"]
REQUIRED_FLAGS = ["is_reserved", "is_disabled"]

# Width, in doc_id units, of the blocks used to compute per-feed running
# marks in two levels (see `accept_newer`).
MARK_BLOCK_IDS = 1 << 16


#: Lets a page end after any document, where Parquet would first take a hundred.
SMALL_PAGES = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "16"}


def dealt(documents: DataFrame) -> DataFrame:
    """The documents stored anew by doc_id in files with small pages, so that
    every later step can read them with all cores and little memory."""
    return materialize(documents.repartition("doc_id"), "documents", SMALL_PAGES)


def parse(documents: DataFrame) -> DataFrame:
    """Add `doc`, the body parsed with the declared document schema, and
    `well_formed`, whether the whole body is one JSON value."""
    return documents.withColumns({
        "doc": F.from_json("body", DOCUMENT_SCHEMA,
                           {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}),
        "well_formed": is_json(F.col("body"))})


def is_json(body: Column) -> Column:
    """Whether a text is exactly one JSON value.

    The parser stops after the first value and ignores what follows.  Inside
    an array only a further element may follow, inside an object only a
    further key, so a body that parses in both places has nothing after it.
    """
    inside = [F.concat(F.lit(a), body, F.lit(b)) for a, b in (("[", "]"), ('{"body":', "}"))]
    return F.coalesce(F.try_parse_json(inside[0]).isNotNull() & F.try_parse_json(inside[1]).isNotNull(), F.lit(False))


def _int_text(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("long"))


def _seconds(c: Column) -> Column:
    """Epoch seconds that a timestamp can hold, else NULL."""
    value = _int_text(c)
    return F.when(value.between(-LATEST_SECOND, LATEST_SECOND), value)


def number(c: Column) -> Column:
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def last_updated_seconds() -> Column:
    return _seconds(F.col("doc.last_updated"))


def _bike_fault(b: Column) -> Column:
    checks = [b[c].isNull() for c in REQUIRED_TEXT + REQUIRED_FLAGS]
    checks += [number(b["lat"]).isNull(),
               number(b["lon"]).isNull(),
               _seconds(b["last_reported"]).isNull(),
               _int_text(b["current_range_meters"]).try_cast("int").isNull()]
    fault = checks[0]
    for c in checks[1:]:
        fault = fault | c
    return b.isNull() | fault


def reason() -> Column:
    """The first failing test for a parsed document, NULL when valid."""
    bikes = F.col("doc.data.bikes")
    malformed = ~F.col("well_formed")
    # One text per key: distinct texts are found by hashing, distinct structs by comparing all pairs.
    keys = F.transform(bikes, lambda b: F.concat(F.length(b["system_id"]), F.lit(":"), b["system_id"], b["bike_id"]))
    return (F.when(malformed, F.lit("malformed"))
            .when(last_updated_seconds().isNull(), F.lit("no_time"))
            .when(bikes.isNull() | (F.size(bikes) == 0), F.lit("no_bikes"))
            .when(F.exists(bikes, _bike_fault), F.lit("missing_value"))
            .when(F.size(F.array_distinct(keys)) != F.size(bikes), F.lit("duplicate_bike")))


def verdicts(parsed: DataFrame) -> DataFrame:
    """One narrow row per document: times, counts and rejection reason."""
    bikes = F.col("doc.data.bikes")
    malformed = ~F.col("well_formed")
    lu = F.when(~malformed, last_updated_seconds())
    return parsed.select(
        "doc_id", "feed_id", "fetched_at",
        lu.alias("last_updated"),
        F.timestamp_seconds(lu).alias("system_update_time"),
        F.when(~malformed, _int_text(F.col("doc.ttl"))).try_cast("int").alias("ttl"),
        F.when(~malformed, F.size(bikes)).alias("_size"),
        reason().alias("reason"))


def require_registered(verdict_rows: DataFrame, feed_ids: list[str]) -> DataFrame:
    """Set documents of feeds without a registry row aside, so that they leave
    the feed's mark alone until the feed is known."""
    unknown = ~F.coalesce(F.col("feed_id").isin(feed_ids), F.lit(False))
    return verdict_rows.withColumn("reason", F.when(unknown, UNREGISTERED).otherwise(F.col("reason")))


def rejected(verdict_rows: DataFrame) -> DataFrame:
    return verdict_rows.where(F.col("reason").isNotNull()).select("doc_id", "feed_id", "reason")


def accept_newer(verdict_rows: DataFrame, marks: DataFrame | None = None,
                 block_ids: int = MARK_BLOCK_IDS) -> DataFrame:
    """Every verdict row with `mark` (the feed's mark before it) and
    `accepted`.

    In doc_id (arrival) order per feed, a valid document is accepted when its
    last_updated is above the feed's mark, the greatest last_updated accepted
    so far; that is the greatest over all earlier valid documents, since a
    document that is not above the mark cannot raise it.  Invalid documents
    never move the mark.  `marks` (feed_id, mark) seeds it from earlier runs.

    The running maximum takes two levels so that no task sorts a whole feed:
    documents are cut into doc_id blocks; one window over each block gives
    the running maximum inside it and the block's maximum; a window over one
    row per block carries the maximum of the feed's earlier blocks in.  Only
    the one-row-per-block table is shuffled a second time.
    """
    value = F.when(F.col("reason").isNull(), F.col("last_updated"))
    rows = verdict_rows.withColumn("_block", F.floor(F.col("doc_id") / F.lit(block_ids)).cast("long"))
    in_block = Window.partitionBy("feed_id", "_block")
    local = (rows.withColumn("_v", value)
             .withColumn("_local", F.max("_v").over(
                 in_block.orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_bmax", F.max("_v").over(in_block)))
    blocks = local.groupBy("feed_id", "_block").agg(F.max("_bmax").alias("_bmax"))
    wb = Window.partitionBy("feed_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("feed_id", "_block", F.max("_bmax").over(wb).alias("_carry"))
    out = local.join(carry, ["feed_id", "_block"], "left")
    mark = F.greatest(F.col("_carry"), F.col("_local"))
    if marks is not None:
        out = out.join(marks.select("feed_id", F.col("mark").alias("_seed")),
                       "feed_id", "left")
        mark = F.greatest(mark, F.col("_seed"))
    out = out.withColumn("mark", mark)
    accepted = F.col("reason").isNull() & (F.col("mark").isNull() | (F.col("last_updated") > F.col("mark")))
    return (out.withColumn("accepted", accepted)
            .drop("_block", "_carry", "_local", "_seed", "_v", "_bmax"))


def accepted_documents(verdict_rows: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """One row per accepted document: doc_id, feed_id, snapshot time, ttl, bikes."""
    return (accept_newer(verdict_rows, marks).where("accepted")
            .select("doc_id", "feed_id", "system_update_time", "ttl",
                    F.col("_size").cast("int").alias("n_bikes")))


def ingest_log(verdict_rows: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Verdict and bike count for every fetched document."""
    return (accept_newer(verdict_rows, marks)
            .select("doc_id", "feed_id", "fetched_at", "system_update_time",
                    F.when(F.col("reason") == UNREGISTERED, F.lit(UNREGISTERED))
                    .when(F.col("reason").isNotNull(), F.lit("rejected"))
                    .when(F.col("accepted"), F.lit("accepted"))
                    .otherwise(F.lit("not_newer")).alias("status"),
                    F.nullif("reason", F.lit(UNREGISTERED)).alias("reason"), F.col("_size").cast("int").alias("n_bikes")))


def flatten(parsed: DataFrame) -> DataFrame:
    """One row per listed bike of every document with a bikes array, before
    validation; each row stamped with its document's snapshot time.

    Nested objects become dotted columns (`rental_uris.android`); numbers are
    converted where their text allows, otherwise NULL.

    Malformed documents are told apart where the rows are made: as a filter, the
    test would be moved to the scan, which has few tasks for all bodies.
    """
    lists = parsed.select("doc_id", "feed_id", "well_formed", last_updated_seconds().alias("last_updated"),
                          F.col("doc.data.bikes").alias("bikes"))
    bikes = lists.select("doc_id", "feed_id", "last_updated", F.explode(F.when(F.col("well_formed"), F.col("bikes"))).alias("b"))
    b = F.col("b")
    return bikes.select(
        "doc_id", "feed_id", "last_updated",
        b["bike_id"].alias("bike_id"), b["system_id"].alias("system_id"),
        number(b["lat"]).alias("lat"), number(b["lon"]).alias("lon"),
        b["is_reserved"].alias("is_reserved"), b["is_disabled"].alias("is_disabled"),
        b["vehicle_type_id"].alias("vehicle_type_id"),
        _seconds(b["last_reported"]).alias("last_reported"),
        _int_text(b["current_range_meters"]).try_cast("int").alias("current_range_meters"),
        b["station_id"].alias("station_id"), b["pricing_plan_id"].alias("pricing_plan_id"),
        b["rental_uris"]["android"].alias("rental_uris.android"),
        b["rental_uris"]["ios"].alias("rental_uris.ios"))


FLATTENED_OUTPUT = [
    "doc_id", "feed_id", "system_update_time", "system_id", "bike_id", "lat", "lon",
    "is_reserved", "is_disabled", "vehicle_type_id", "last_reported", "current_range_meters",
    "station_id", "pricing_plan_id", "rental_uri_android", "rental_uri_ios",
]


def flattened_view(flat: DataFrame) -> DataFrame:
    """The flattened rows with snapshot and report times as timestamps."""
    return flat.select(
        "doc_id", "feed_id", F.timestamp_seconds("last_updated").alias("system_update_time"),
        "system_id", "bike_id", "lat", "lon", "is_reserved", "is_disabled", "vehicle_type_id",
        F.timestamp_seconds("last_reported").alias("last_reported"), "current_range_meters",
        "station_id", "pricing_plan_id",
        F.col("`rental_uris.android`").alias("rental_uri_android"),
        F.col("`rental_uris.ios`").alias("rental_uri_ios"))
