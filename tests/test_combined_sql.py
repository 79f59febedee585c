"""One-pass archive-plus-documents jobs against their SQL statements."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from velotide.plans import combined, combined_sql


def test_weekly_usage(spark, data_dir, duck_con):
    assert_same_rows(combined.weekly_usage_by_bike(spark, data_dir), duck_con,
                     combined_sql.WEEKLY_USAGE_BY_BIKE_SQL, ordered=True)


def test_combined_state(spark, data_dir, duck_con):
    assert_same_rows(combined.combined_state(spark, data_dir), duck_con,
                     combined_sql.RESUME_TRACKING_FROM_ARCHIVE_SQL)


def test_document_state_and_trips(spark, data_dir, duck_con):
    h = combined.CombinedHistory(spark, data_dir, with_archive=False)
    assert_same_rows(h.state(), duck_con, combined_sql.TRACK_FLEET_STREAM_SQL)
    assert_same_rows(h.trips().where(F.col("end_time").isNotNull()), duck_con,
                     combined_sql.STREAM_CLOSED_TRIPS_SQL)
