"""Laws that tie the jobs together, checked on the sf0.01 tables."""

import re

from pyspark.sql import functions as F
from velotide.plans import archive


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_apply_snapshot_equals_history(spark, data_dir):
    _same(archive.apply_snapshot(spark, data_dir), archive.fleet_state_from_history(spark, data_dir))


def test_apply_snapshot_trips_equal_history(spark, data_dir):
    _same(archive.apply_snapshot_trips(spark, data_dir), archive.trips_from_history(spark, data_dir))


def test_state_invariants(spark, data_dir):
    state = archive.fleet_state_from_history(spark, data_dir)
    trips = archive.trips_from_history(spark, data_dir)
    assert state.groupBy("feed_id", "system_id", "bike_id").count().where("count > 1").count() == 0
    assert state.where(F.col("is_free") != F.col("free_state_start").isNotNull()).count() == 0
    open_trips = trips.where(F.col("end_time").isNull()).groupBy("feed_id", "system_id", "bike_id").count()
    assert open_trips.where("count > 1").count() == 0
    non_free = state.where(~F.col("is_free")).select("feed_id", "system_id", "bike_id")
    _same(non_free, open_trips.select("feed_id", "system_id", "bike_id"))


def test_usage_total_is_sum_of_by_bike(spark, data_dir):
    by_bike = archive.usage_by_bike(spark, data_dir).agg(
        F.sum("total_distance"), F.sum("total_seconds"), F.sum("total_trip_count")).first()
    total = archive.usage_total(spark, data_dir).first()
    assert abs(by_bike[0] - total["total_distance"]) < 1e-6
    assert by_bike[1] == total["total_seconds"] and by_bike[2] == total["total_trip_count"]


def test_departures_equal_trips(spark, data_dir):
    dep = archive.snapshot_transitions(spark, data_dir).groupBy("feed_id").agg(F.sum("n_departed").alias("n"))
    trips = archive.trips_from_history(spark, data_dir).groupBy("feed_id").count()
    _same(dep.select("feed_id", F.col("n").cast("long")), trips.select("feed_id", F.col("count").cast("long")))


def test_fold_equals_one_pass(spark, data_dir):
    _same(archive.fold_snapshots_state(spark, data_dir), archive.fleet_state_from_history(spark, data_dir))
    _same(archive.fold_snapshots_trips(spark, data_dir), archive.trips_from_history(spark, data_dir))


def test_distance_sql_function_equals_column(spark, data_dir):
    from velotide.functions.geo import trip_km
    sql = archive.distance_sql_function(spark, data_dir)
    col = (archive.trips_from_history(spark, data_dir).where(F.col("end_time").isNotNull())
           .select("feed_id", "system_id", "bike_id", "start_time", trip_km().alias("km")))
    _same(sql, col)


def test_export_json_keeps_nulls_and_http_dates(spark, data_dir):
    import json
    rows = archive.export_search_json(spark, data_dir).collect()
    assert rows
    for r in rows[:50]:
        obj = json.loads(r["json"])
        assert set(obj) == {"bike_id", "system_id", "lat", "lon", "vehicle_type_id",
                            "current_range_meters", "distance", "free_state_start"}
        assert obj["free_state_start"].endswith(" GMT") and obj["free_state_start"][3:5] == ", "


def test_usage_report_json_round_trip(spark, data_dir):
    import json
    report = archive.usage_report(spark, data_dir).first()
    obj = json.loads(archive.usage_report_json(spark, data_dir).first()["json"])
    assert set(obj) == {"global", "by_bikes"}
    assert obj["global"]["total_trip_count"] == report["global"]["total_trip_count"]
    assert [(b["system_id"], b["bike_id"]) for b in obj["by_bikes"]] == \
        [(b["system_id"], b["bike_id"]) for b in report["by_bikes"]]
    by_bike = archive.usage_by_bike(spark, data_dir).collect()
    assert [(r["system_id"], r["bike_id"]) for r in by_bike] == \
        [(b["system_id"], b["bike_id"]) for b in obj["by_bikes"]]


def test_empty_window_report_keeps_nulls(spark, data_dir):
    import json
    # A window after the data ends holds no trips.
    obj = json.loads(archive.usage_report_json(spark, data_dir, now="2030-01-01 00:00:00", hour_window=1)
                     .first()["json"])
    assert obj == {"global": {"total_distance": None, "total_time": None, "total_trip_count": 0},
                   "by_bikes": []}
    total = archive.usage_total(spark, data_dir, now="2030-01-01 00:00:00", hour_window=1).collect()
    assert [tuple(r) for r in total] == [(None, None, None, 0)]


def test_search_json_folder_round_trip(spark, data_dir):
    import json
    import os
    import tempfile
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "search")
    archive.write_search_json(spark, data_dir, path)
    back = [json.loads(r["value"]) for r in spark.read.text(path).collect()]
    rows = archive.nearby_free_bikes(spark, data_dir).collect()
    assert sorted((o["system_id"], o["bike_id"]) for o in back) == \
        sorted((r["system_id"], r["bike_id"]) for r in rows)


def test_trip_query_binds_values_apart_from_the_text(spark, data_dir):
    trips = archive.trips_from_history(spark, data_dir)
    system = trips.groupBy("system_id").count().orderBy(F.desc("count")).first()["system_id"]
    day = (F.col("start_time") >= "2026-12-03") & (F.col("start_time") < "2026-12-04")
    got = archive.parameterised_trip_query(spark, data_dir, system=system)
    assert got.count() > 0
    _same(got, trips.where(day & (F.col("system_id") == system)))
    # Made up for the test: a value that would match every row if it became SQL.
    assert archive.parameterised_trip_query(spark, data_dir, system="x' OR '1'='1").count() == 0


def test_pending_by_anti_join_equals_mark_filter(spark, data_dir):
    from velotide.operators import validation
    from velotide.functions.durations import instant
    view = archive.archive_view(spark, data_dir)
    applied = view.timeline.where(F.col("system_update_time") <= instant(archive.PENDING_MARK))
    _same(validation.pending(view.accepted_rows(), applied), archive.pending_sightings(spark, data_dir))


def test_export_json_numbers_equal_source(spark, data_dir):
    import json
    src = {(r["feed_id"], r["system_id"], r["bike_id"]): r
           for r in archive.nearby_free_bikes(spark, data_dir).collect()}
    for r in archive.export_search_json(spark, data_dir).collect():
        obj, s = json.loads(r["json"]), src[(r["feed_id"], r["system_id"], r["bike_id"])]
        assert obj["lat"] == s["lat"] and obj["lon"] == s["lon"] and obj["distance"] == s["distance"]
        assert obj["current_range_meters"] == s["current_range_meters"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_observations_are_dealt_by_bike_once(spark, small_dir):
    dealt = r"Exchange hashpartitioning\(feed_id#\d+, system_id#\d+, bike_id#\d+, \d+\), "
    plan = plan_of(archive.fleet_state_from_history(spark, small_dir))
    assert re.search(dealt + "REPARTITION", plan) and not re.search(dealt + "ENSURE", plan)


def test_observations_are_sorted_once(spark, small_dir):
    by_bike = r"\bSort \[feed_id#\d+ ASC NULLS FIRST, system_id#"
    assert len(re.findall(by_bike, plan_of(archive.fleet_state_from_history(spark, small_dir)))) == 1


def test_duplicate_keys_take_one_shuffle(spark, small_dir):
    assert plan_of(archive.duplicate_sighting_keys(spark, small_dir)).count("Exchange ") == 1
