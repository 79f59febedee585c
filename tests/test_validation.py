"""How archived observations are dealt out before they are judged."""

from datetime import datetime

from velotide.operators import validation
from velotide.schemas import OBSERVATION_SCHEMA


def _sightings(spark, n):
    """n bikes of one snapshot, made up for the test."""
    at = datetime(2026, 12, 1)
    rows = [("f", at, "s", f"b{i}", 48.0, 2.0, False, False, "bike", at, 0, None, "plan", "", "") for i in range(n)]
    values = [dict(zip(["feed_id", "system_update_time", "system_id", "bike_id", "lat", "lon", "is_reserved", "is_disabled",
                        "vehicle_type_id", "last_reported", "current_range_meters", "station_id", "pricing_plan_id",
                        "rental_uri_android", "rental_uri_ios"], r)) for r in rows]
    return spark.createDataFrame(values, OBSERVATION_SCHEMA)


def test_more_sightings_are_dealt_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(validation, "ROWS_A_TASK", 5, raising=False)
    rows = validation.distinct_rows(_sightings(spark, 100))
    assert rows.count() == 100
    assert rows.rdd.getNumPartitions() == 21
