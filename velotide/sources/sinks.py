"""Writing results: JSON exports and atomically committed table appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.durations import http_date

SEARCH_JSON_MEMBERS = ["bike_id", "system_id", "lat", "lon", "vehicle_type_id",
                       "current_range_meters", "distance", "free_state_start"]


def search_json_records(results: DataFrame) -> DataFrame:
    """One JSON object per search result row; NULLs are written as null and
    free_state_start as an HTTP date."""
    # 32-bit coordinates are written as doubles, so each JSON number is
    # exactly the stored value (float text would round it).
    members = [F.col(c).cast("double").alias(c) if c in ("lat", "lon") else F.col(c)
               for c in SEARCH_JSON_MEMBERS if c != "free_state_start"]
    obj = F.struct(*members, http_date("free_state_start").alias("free_state_start"))
    return results.select("feed_id", "system_id", "bike_id",
                          F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def write_json_folder(records: DataFrame, path: str) -> None:
    """Write the `json` column as a folder of JSON-lines text files."""
    records.select("json").write.mode("overwrite").text(path)


def report_json(report: DataFrame) -> DataFrame:
    """The usage report as one JSON object with keys global and by_bikes."""
    return report.select(F.to_json(F.struct("global", "by_bikes"),
                                   {"ignoreNullFields": "false"}).alias("json"))
