"""Reading the stored tables.

Each table is one Parquet dataset under a data folder, named after the
table.  Column selection and filters written after `read_table` reach the
Parquet scan (ReadSchema / PushedFilters), so jobs read only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotide.session import pin_session, scan_tasks


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    pin_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation archive: one row per bike listed in one snapshot."""
    return read_table(spark, data_dir, "bike_sightings")


def feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fetched feed documents, one row per fetch, doc_id in arrival order.

    Few tasks scan them; `documents.dealt` spreads them before they are parsed.
    """
    return read_table(spark, data_dir, "feed_documents").coalesce(scan_tasks(spark))


def feed_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed: its ingestion config."""
    return read_table(spark, data_dir, "feed_registry")


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests logged by the search and statistics endpoints."""
    return read_table(spark, data_dir, "api_requests")


def parameterised_query(spark: SparkSession, sql: str, views: dict[str, DataFrame],
                        args: dict) -> DataFrame:
    """Run SQL text with named parameter markers (:name) over DataFrames
    registered as temporary views.  Values are bound by Spark, never pasted
    into the text."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)

