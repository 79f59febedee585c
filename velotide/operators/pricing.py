"""Charging trips by the price list in force when they started.

Price lists are published like bike lists: whole documents, sometimes late,
repeated or cut off.  A list holds from its `last_updated` to that of the
feed's next list, whenever it arrived.  Lists are cut into days, so a trip
meets only its own day's prices of its own plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotide.schemas import BIKE_KEY, PLAN_DOCUMENT_SCHEMA
from velotide.sources.documents import is_json, last_updated_seconds, number

MICROS_A_MINUTE = 60_000_000.0


def received_lists(plan_documents: DataFrame) -> DataFrame:
    """Every readable list as it arrived: feed_id, doc_id, valid_from, plans."""
    return (plan_documents.withColumn("doc", F.from_json("body", PLAN_DOCUMENT_SCHEMA))
            .where(is_json(F.col("body")))
            .select("feed_id", "doc_id", F.timestamp_seconds(last_updated_seconds()).alias("valid_from"),
                    F.col("doc.data.plans").alias("plans"))
            .where("valid_from is not null"))


def price_lists(plan_documents: DataFrame, plan_feeds: DataFrame) -> DataFrame:
    """The price lists of landed documents in order of time (see `in_order`)."""
    return in_order(received_lists(plan_documents), plan_feeds)


def in_order(received: DataFrame, plan_feeds: DataFrame) -> DataFrame:
    """One row per list: feed_id (of the bikes), valid_from, valid_until (NULL
    for the last) and its plans.  Of lists with one time the last arrival holds."""
    lists = (received.join(plan_feeds.select("feed_id", "bike_feed_id"), "feed_id")
             .groupBy(F.col("bike_feed_id").alias("feed_id"), "valid_from")
             .agg(F.max_by("plans", "doc_id").alias("plans")))
    until = F.lead("valid_from").over(Window.partitionBy("feed_id").orderBy("valid_from"))
    return lists.withColumn("valid_until", until)


def first_of_each(plans: Column) -> Column:
    """The plans of a list; of those with one id the first holds."""
    ids = F.transform(plans, lambda p: p["plan_id"])
    return F.filter(plans, lambda p, i: F.array_position(ids, p["plan_id"]) == i + 1)


def price_periods(lists: DataFrame) -> DataFrame:
    """How long each plan was on offer on the same terms.

    A period spans consecutive lists that offer the plan with equal name,
    currency, price and steps, numbers compared by value; a list without the
    plan ends it.  Plans without an id are left out.
    """
    def step(s: Column) -> Column:
        whole = [number(s[c]).cast("int").alias(c) for c in ("start", "interval", "end")]
        return F.struct(whole[0], number(s["rate"]).alias("rate"), *whole[1:])

    plan = F.col("plan")
    terms = F.struct(plan["name"].alias("plan_name"), plan["currency"].alias("currency"), number(plan["price"]).alias("price"),
                     F.transform(plan["per_min_pricing"], step).alias("per_min_pricing"))
    offers = (lists.select("feed_id", "valid_from", "valid_until", F.explode(first_of_each(F.col("plans"))).alias("plan"))
              .select("feed_id", plan["plan_id"].alias("plan_id"), "valid_from", "valid_until", terms.alias("terms")))
    w = Window.partitionBy("feed_id", "plan_id").orderBy("valid_from")
    goes_on = (F.lag("valid_until").over(w) == F.col("valid_from")) & F.lag("terms").over(w).eqNullSafe(F.col("terms"))
    numbered = (offers.withColumn("begins", F.when(goes_on, 0).otherwise(1))
                .withColumn("period", F.sum("begins").over(w)))
    periods = numbered.groupBy("feed_id", "plan_id", "period").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_until", "valid_from").alias("valid_to"), F.first("terms").alias("terms"))
    return periods.select(F.col("feed_id").alias("bike_feed_id"), "plan_id", "valid_from", "valid_to", "terms.*")


def daily_prices(lists: DataFrame, first: Column, last: Column) -> DataFrame:
    """The plans of each list, one row for each day from `first` to `last` on
    which the list is in force.  Plans without a usable price are left out; of
    plans with one id in a list the first holds."""
    begin, end = F.greatest("valid_from", first), F.least("valid_until", last)
    spread = (lists.where(begin <= end)
              .select("feed_id", "valid_from", "valid_until", F.explode(first_of_each(F.col("plans"))).alias("plan"),
                      F.sequence(F.to_date(begin), F.to_date(end)).alias("days")))
    return (spread.select("feed_id", F.col("plan.plan_id").alias("pricing_plan_id"), "valid_from", "valid_until",
                          F.col("plan.currency").alias("currency"), number(F.col("plan.price")).alias("price"),
                          F.col("plan.per_min_pricing").alias("steps"), F.explode("days").alias("day"))
            .where("price is not null"))


def charge(minutes: Column, price: Column, steps: Column) -> Column:
    """The price to unlock plus, for each step, its rate for every interval
    begun between its start and end minute; without an interval, the rate once."""
    def due(total: Column, step: Column) -> Column:
        begin = F.coalesce(number(step["start"]), F.lit(0.0))
        ridden = F.least(minutes, number(step["end"])) - begin
        interval = number(step["interval"])
        begun = F.when(interval > 0, F.greatest(F.ceil(ridden / F.nullif(interval, F.lit(0.0))), F.lit(0))).otherwise(
            F.when(ridden > 0, 1).otherwise(0))
        return total + number(step["rate"]) * begun
    return F.aggregate(F.coalesce(steps, F.array()), price, due)


def revenue_by_bike(closed_trips: DataFrame, lists: DataFrame, first: Column, last: Column) -> DataFrame:
    """Trips and revenue per bike and currency; trips without a price count
    under a NULL currency.  first, last: bounds of the trips' start times."""
    trips = closed_trips.select(*BIKE_KEY, "pricing_plan_id", "start_time", "end_time",
                                F.to_date("start_time").alias("day"))
    prices = daily_prices(lists, first, last).alias("p")
    keys = ["feed_id", "pricing_plan_id", "day"]
    same = [F.col(f"t.{k}") == F.col(f"p.{k}") for k in keys]
    in_force = (F.col("start_time") >= F.col("valid_from")) & (
        F.col("valid_until").isNull() | (F.col("start_time") < F.col("valid_until")))
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(MICROS_A_MINUTE)
    priced = trips.alias("t").join(prices, [*same, in_force], "left").select(
        *[F.col(f"t.{k}").alias(k) for k in BIKE_KEY], "currency",
        F.when(F.col("price").isNotNull(), charge(minutes, F.col("price"), F.col("steps"))).alias("charge"))
    return priced.groupBy(*BIKE_KEY, "currency").agg(
        F.count("*").alias("n_trips"), F.sum("charge").alias("revenue"))
