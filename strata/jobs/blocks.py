"""Reports that show one building block of the pipeline at a time, over a folder of feeds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.jobs.loads import bronze_load
from strata.operators import marts
from strata.operators.views import (
    DEVICES_VIEW,
    SUBSCRIPTIONS_VIEW,
    count_rows_sql,
    query_views,
)
from strata.session import ensure_utc, scratch_dir
from strata.sinks.tables import append, overwrite, read_table
from strata.sources.landing import device_landing, subscription_landing
from strata.specs import BRONZE_LINEAGE, DEVICE, struct

PREVIEW_ROWS = 20


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Whole current content of the bronze device table, read back by path after a load."""
    lake, _ = bronze_load(spark, folder, DEVICE)
    stored = spark.read.parquet(lake.bronze(DEVICE))
    return stored.select(*DEVICE.record_names, *[n for n, _ in BRONZE_LINEAGE])


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-method counts from Spark SQL over the feeds registered as the silver view names."""
    ensure_utc(spark)
    views = {
        DEVICES_VIEW: device_landing(spark, folder),
        SUBSCRIPTIONS_VIEW: subscription_landing(spark, folder),
    }
    return query_views(spark, views, count_rows_sql(SUBSCRIPTIONS_VIEW, "payment_method", "purchases_per_user_id"))


def append_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the device records twice to a new table: appends never deduplicate."""
    ensure_utc(spark)
    path = scratch_dir(spark, "append") + "/devices"
    records = device_landing(spark, folder).select(*DEVICE.record_names)
    append(records, path, schema=DEVICE.record_schema)
    append(records, path, schema=DEVICE.record_schema)
    return read_table(spark, path, DEVICE.record_schema)


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a load-date table twice; only the second load date's rows remain."""
    ensure_utc(spark)
    path = scratch_dir(spark, "overwrite") + "/devices_per_user"
    schema = struct([("user_id", "bigint"), ("device_count", "bigint"),
                     ("gold_ingestion_time", "timestamp"), ("date", "date")])
    counts = marts.devices_per_user(device_landing(spark, folder))
    for day in (5, 6):
        stamped = counts.withColumn(
            "gold_ingestion_time",
            F.lit(_dt.datetime(2025, 1, day, 12, tzinfo=_dt.timezone.utc)).cast("timestamp"),
        )
        overwrite(stamped, path, schema=schema, partition_by=("date",),
                  generated={"date": "CAST(gold_ingestion_time AS DATE)"})
    return read_table(spark, path, schema)


def devices_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Device rows per user (null user is a group)."""
    return marts.devices_per_user(device_landing(spark, folder))


def sort_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-method counts in descending order, with each row's 1-based position.

    Ties are ordered by payment method so positions are repeatable; the window runs over the
    aggregated rows (one per payment method), not over subscriptions.
    """
    counts = marts.partnerships(subscription_landing(spark, folder))
    order = Window.orderBy(F.col("purchases_per_user_id").desc(), F.col("payment_method").asc_nulls_first())
    return counts.select("*", F.row_number().over(order).alias("position")).orderBy("position")


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first rows of the device feed in a total order (by id, then every other column)."""
    order = ["id", "dt_current_timestamp", "landing_file", "landed_at", "uid", "build_number",
             "manufacturer", "model", "platform", "serial_number", "user_id", "version"]
    return marts.preview(device_landing(spark, folder), PREVIEW_ROWS,
                         [F.col(c).asc_nulls_first() for c in order])


def lineage_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """The six lineage values a bronze load stamped, once per load."""
    _, bronze = bronze_load(spark, folder, DEVICE)
    return bronze.select(*[n for n, _ in BRONZE_LINEAGE]).distinct()


def event_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct event dates of the device feed with their year, month and day."""
    ensure_utc(spark)
    dated = marts.gold_devices(
        device_landing(spark, folder).withColumns(
            {"bronze_ingestion_time": F.lit(None).cast("timestamp"),
             "silver_ingestion_time": F.lit(None).cast("timestamp")}
        )
    )
    return dated.select("dt_current", "year", "month", "day").distinct()
