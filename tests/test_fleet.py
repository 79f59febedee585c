"""Stored fleet tables, prices and public ids."""

import os
import tempfile
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from velotide.operators import pricing
from velotide.plans import archive, fleet, fleet_sql


def same(a, b):
    rows = [Counter(map(tuple, x.select(*b.columns).collect())) for x in (a, b)]
    assert rows[0] == rows[1]


@pytest.mark.parametrize("job, sql", [
    (fleet.commit_fleet_update, fleet_sql.COMMIT_FLEET_UPDATE_SQL),
    (fleet.regular_fleet_updates, fleet_sql.REGULAR_FLEET_UPDATES_SQL),
    (fleet.revenue_by_bike, fleet_sql.REVENUE_BY_BIKE_SQL),
    (fleet.load_pricing_plans, fleet_sql.LOAD_PRICING_PLANS_SQL),
])
def test_job_equals_its_statement(spark, data_dir, duck_con, job, sql):
    assert_same_rows(job(spark, data_dir), duck_con, sql, abs_tol=1e-3)


def stored(fleet_tables):
    return [Counter(map(tuple, x.collect())) for x in (fleet_tables.state(), fleet_tables.trips())]


def test_public_rows_come_from_one_pass_over_the_archive(spark, small_dir):
    public = fleet.publish_rotated_feed(spark, small_dir)
    assert not [path for path in public.inputFiles() if "bike_sightings" in path]


def test_public_ids_change_with_each_spell(spark, small_dir):
    root = tempfile.mkdtemp(prefix="ids-")
    first = fleet.publish_rotated_feed(spark, small_dir, root)
    assert not {"bike_id", "rental_uri_android", "rental_uri_ios"} & set(first.columns)
    same(first.drop("public_id"), archive.accepted_sightings(spark, small_dir).select(*first.drop("public_id").columns))
    sizes = Counter(r["count"] for r in first.groupBy("public_id").count().collect())
    assert sizes == Counter(r.n_snapshots for r in archive.bike_presence_spells(spark, small_dir).collect())
    assert first.groupBy("feed_id", "system_update_time", "public_id").count().where("count > 1").count() == 0

    # Bikes still listed at the end keep their ids in the next run, all others get new ones.
    ids = lambda df: {r.public_id for r in df.select("public_id").distinct().collect()}
    again = fleet.publish_rotated_feed(spark, small_dir, root)
    last = first.groupBy("feed_id").agg(F.max("system_update_time").alias("system_update_time"))
    assert ids(first) & ids(again) == ids(first.join(last, ["feed_id", "system_update_time"]))


def test_a_rate_without_interval_is_due_once(spark):
    # Made-up price steps.
    rides = spark.createDataFrame([(0.0,), (5.0,), (30.0,)], "minutes double")
    steps = F.from_json(F.lit('[{"start":"0","rate":"2","interval":"0"},{"start":"10","rate":"1"}]'), "array<struct<start:string,rate:string,interval:string,end:string>>")
    assert [r[0] for r in rides.select(pricing.charge(F.col("minutes"), F.lit(1.0), steps)).collect()] == [1.0, 3.0, 4.0]


def test_price_periods(spark):
    # Made-up lists: a price as text, a list without the plan, one that arrives late and changes the name, a repeated id.
    plan = '{"plan_id":"a","name":"%s","currency":"EUR","price":%s,"per_min_pricing":[{"start":0,"rate":%s,"interval":10}]}'
    lists = [(1000, plan % ("Jour", "1.5", "1")), (2000, plan % ("Jour", '"1.50"', "1.0")), (3000, ""), (4000, plan % ("Jour", "1.5", "1")),
             (5000, plan % ("Jour", "1.5", "1") + "," + plan % ("Other", "9", "9")), (1500, plan % ("Nuit", "1.5", "1"))]
    docs = [(i, "p", '{"last_updated":%d,"data":{"plans":[%s]}}' % x) for i, x in enumerate(lists)]
    found = pricing.price_periods(pricing.price_lists(
        spark.createDataFrame(docs, "doc_id long, feed_id string, body string"),
        spark.createDataFrame([("p", "f")], "feed_id string, bike_feed_id string")))
    seconds = found.select(F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "plan_name", "price")
    assert sorted(map(tuple, seconds.collect())) == [
        (1000, 1500, "Jour", 1.5), (1500, 2000, "Nuit", 1.5), (2000, 3000, "Jour", 1.5), (4000, None, "Jour", 1.5)]


def test_charges(spark):
    # Made-up prices: a quoted price, two steps, a repeated list, a plan that is missing for a while.
    plan = ('{"plan_id":"a","currency":"EUR","price":"1.50","per_min_pricing":'
            '[{"start":0,"rate":0.5,"interval":10,"end":20},{"start":20,"rate":1,"interval":1}]}')
    body = '{"last_updated":%d,"data":{"plans":[%s]}}'
    docs = [(1, "p", body % (1000, plan)), (2, "p", body % (5000, "")), (3, "p", body % (1000, plan.replace("1.50", "2"))),
            (4, "p", body % (9000, plan)), (5, "p", (body % (1, plan))[:-2])]
    lists = pricing.price_lists(spark.createDataFrame(docs, "doc_id long, feed_id string, body string"),
                                spark.createDataFrame([("p", "f")], "feed_id string, bike_feed_id string"))
    at = lambda s: datetime.fromtimestamp(s, timezone.utc)
    trips = [("f", "s", "early", "a", at(999), at(1100)), ("f", "s", "short", "a", at(1000), at(1600)),
             ("f", "s", "long", "a", at(1000), at(1000 + 21 * 60 + 1)), ("f", "s", "gap", "a", at(6000), at(6100)),
             ("f", "s", "back", "a", at(90000), at(89000)), ("f", "s", "other", "A", at(1000), at(1600))]
    closed = spark.createDataFrame(trips, "feed_id string, system_id string, bike_id string, pricing_plan_id string, "
                                          "start_time timestamp, end_time timestamp")
    got = pricing.revenue_by_bike(closed, lists, F.lit(at(0)), F.lit(at(100000))).collect()
    assert {r.bike_id: (r.currency, r.revenue) for r in got} == {
        "early": (None, None), "short": ("EUR", 2.5), "long": ("EUR", 5.0), "gap": (None, None),
        "back": ("EUR", 1.5), "other": (None, None)}
