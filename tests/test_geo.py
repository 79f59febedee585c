"""Distance and duration expressions on small rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from velotide.functions.durations import duration_text
from velotide.functions.geo import distance, register_distance_function

VECTORS = [
    ((48.0, 2.0, 48.0, 2.0), "K", 0.0),
    ((0.0, 0.0, 0.0, 1.0), "K", 111.189577),
    ((0.0, 0.0, 0.0, 1.0), "N", 59.997756),
    ((0.0, 0.0, 0.0, 1.0), "M", 69.09),
    ((0.0, 0.0, 0.0, 1.0), "k", 69.09),
    ((0.0, 0.0, 0.0, 1.0), None, 69.09),
    ((0.0, 179.5, 0.0, -179.5), "K", 111.189577),
    ((48.8566, 2.3522, 51.5074, -0.1278), "K", 343.539532),
    ((8.0, 0.0, -8.0, 180.0), "K", 20014.123853),
    ((None, 0.0, 0.0, 1.0), "K", None),
    ((float("nan"), 0.0, 0.0, 1.0), "K", float("nan")),
]


def test_distance_vectors(spark):
    df = spark.createDataFrame([(*p, u) for p, u, _ in VECTORS],
                               "a double, b double, c double, d double, u string")
    got = df.select(distance("a", "b", "c", "d", F.col("u")).alias("x")).collect()
    register_distance_function(spark, "dist_t")
    df.createOrReplaceTempView("vectors")
    via_sql = spark.sql("SELECT dist_t(a, b, c, d, u) AS x FROM vectors").collect()
    for (p, u, exp), r, s in zip(VECTORS, got, via_sql):
        for v in (r["x"], s["x"]):
            if exp is None:
                assert v is None
            elif math.isnan(exp):
                assert math.isnan(v)
            else:
                assert v == pytest.approx(exp, abs=1e-6), (p, u)


@pytest.mark.parametrize("secs,text", [
    (0, "0:00:00"), (300, "0:05:00"), (90300, "1 day, 1:05:00"), (172800, "2 days, 0:00:00"),
    (-300, "-1 day, 23:55:00"), (-86400, "-1 day, 0:00:00"), (-172801, "-3 days, 23:59:59"),
    (None, None)])
def test_duration_text_matches_timedelta(spark, secs, text):
    import datetime as dt
    if secs is not None:
        assert str(dt.timedelta(seconds=secs)) == text
    got = spark.createDataFrame([(secs,)], "s long").select(duration_text("s").alias("t")).first()["t"]
    assert got == text
