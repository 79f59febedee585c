"""Document validation, newer-only acceptance and flattening, against a
plain-Python reading of the same bodies with the json module."""

import json
import re

import pytest
from pyspark.sql import functions as F
from velotide.sources import documents

REQ_TEXT = ["system_id", "bike_id", "vehicle_type_id", "pricing_plan_id"]


def _num_ok(v, kind):
    if isinstance(v, bool) or v is None:
        return False
    if isinstance(v, (int, float)):
        return kind == "double" or isinstance(v, int)
    if isinstance(v, str):
        try:
            float(v) if kind == "double" else int(v.strip())
            return v.strip() != "" and (kind == "double" or v.strip().lstrip("+-").isdigit())
        except ValueError:
            return False
    return False


def python_reason(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict) or isinstance(doc.get("last_updated"), bool) \
            or not re.fullmatch(r"-?[0-9]+", str(doc.get("last_updated"))):
        return "no_time"
    data = doc.get("data")
    bikes = data.get("bikes") if isinstance(data, dict) else None
    if not isinstance(bikes, list) or not bikes:
        return "no_bikes"
    for b in bikes:
        if not isinstance(b, dict):
            return "missing_value"
        if any(not isinstance(b.get(k), str) for k in REQ_TEXT):
            return "missing_value"
        if any(not isinstance(b.get(k), bool) for k in ("is_reserved", "is_disabled")):
            return "missing_value"
        if not (_num_ok(b.get("lat"), "double") and _num_ok(b.get("lon"), "double")
                and _num_ok(b.get("current_range_meters"), "int")
                and isinstance(b.get("last_reported"), int)):
            return "missing_value"
    keys = [(b["system_id"], b["bike_id"]) for b in bikes]
    if len(set(keys)) != len(keys):
        return "duplicate_bike"
    return None


def python_accepted(rows):
    """rows: (doc_id, feed_id, body) -> {doc_id: last_updated} accepted."""
    marks, out = {}, {}
    for doc_id, feed, body in sorted(rows):
        if python_reason(body) is not None:
            continue
        lu = json.loads(body)["last_updated"]
        if feed not in marks or lu > marks[feed]:
            marks[feed] = lu
            out[doc_id] = lu
    return out


# Made-up documents, one per rejection reason plus valid edge cases.
def _bike(**over):
    b = {"bike_id": "b1", "system_id": "s", "lat": 48.7, "lon": 2.1, "is_reserved": False,
         "is_disabled": False, "vehicle_type_id": "ebike", "last_reported": 100,
         "current_range_meters": 1000, "pricing_plan_id": "p"}
    b.update(over)
    return b


def _doc(lu, bikes, **extra):
    d = {"last_updated": lu, "ttl": 60, "data": {"bikes": bikes}}
    d.update(extra)
    return json.dumps(d)


MADE_UP = [
    (1, "f", _doc(100, [_bike()])),
    (2, "f", '{"last_updated": 200, "data": {"bikes": [{"bike_id": "x"'),
    (3, "f", _doc("300", [_bike()])),
    (4, "f", _doc(300.5, [_bike()])),
    (5, "f", json.dumps({"last_updated": 300, "data": {}})),
    (6, "f", _doc(300, [])),
    (7, "f", _doc(300, [_bike(lat=None)])),
    (8, "f", _doc(300, [_bike(is_reserved="true")])),
    (9, "f", _doc(300, [_bike(current_range_meters="n/a")])),
    (10, "f", _doc(300, [_bike(), _bike()])),
    (11, "f", _doc(300, [_bike(current_range_meters="12000", station_id="Gare Saint-Lazare",
                               vehicle_equipment=["child_seat"]), _bike(bike_id="B1")])),
    (12, "f", _doc(300, [_bike()])),
    (13, "f", _doc(250, [_bike()])),
    (14, "g", _doc(50, [_bike(rental_uris={"android": "a,b", "ios": "c"})])),
    (15, "f", json.dumps([1, 2])),
    (16, "f", _doc(400, [_bike(bike_id=" b1 ", system_id="S")])),
]


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(
        [(d, f, None, b) for d, f, b in MADE_UP],
        "doc_id long, feed_id string, fetched_at timestamp, body string")


def test_bikes_are_told_apart_by_both_ids(spark):
    def body(*ids):
        bikes = [{"system_id": s, "bike_id": b, "lat": 1.5, "lon": 1.5, "is_reserved": False, "is_disabled": False, "vehicle_type_id": "v",
                  "last_reported": 1, "current_range_meters": 1, "pricing_plan_id": "p"} for s, b in ids]
        return json.dumps({"last_updated": 1, "ttl": 1, "data": {"bikes": bikes}})
    docs = spark.createDataFrame([(1, "f", body(("a", "bc"), ("ab", "c"), ("1:a", "b"))), (2, "f", body(("a", "b"), ("x", "y"), ("a", "b")))],
                                 "doc_id long, feed_id string, body string").withColumn("fetched_at", F.current_timestamp())
    rows = documents.verdicts(documents.parse(docs)).collect()
    assert {r.doc_id: r.reason for r in rows} == {1: None, 2: "duplicate_bike"}
