"""Reports and loads over raw landing text and the processed-file history.

Each function takes a SparkSession and the folder holding ``landing_lines.parquet`` (raw lines of
newly arrived files), the decoded feeds and ``load_history.parquet``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.lake import BATCH_ID, COMMITTED, SOURCE_FILE, STARTED, Lake
from strata.plans.layers import load_bronze, load_raw_lines
from strata.session import ensure_utc, scratch_dir, utc_now
from strata.sinks.tables import append, read_table
from strata.sources import raw_json
from strata.sources.landing import (
    device_landing,
    landing_lines,
    load_history,
    subscription_landing,
)
from strata.specs import DEVICE, LANDING_FILE, SUBSCRIPTION, FeedSpec, struct


def _lines(spark: SparkSession, folder: str, feed: FeedSpec) -> DataFrame:
    ensure_utc(spark)
    return landing_lines(spark, folder).where(F.col("feed") == feed.name)


def parse_feed_lines(spark: SparkSession, folder: str, feed: FeedSpec) -> DataFrame:
    """Typed rows of the feed's raw lines with an inferred schema and corrupt records kept."""
    return raw_json.parse_lines(_lines(spark, folder, feed), feed)


def landing_json_parse_devices(spark: SparkSession, folder: str) -> DataFrame:
    return parse_feed_lines(spark, folder, DEVICE)


def landing_json_parse_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return parse_feed_lines(spark, folder, SUBSCRIPTION)


def landing_json_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load newly arrived raw device files into a fresh bronze table and read it back."""
    lake = Lake(scratch_dir(spark, "raw-bronze"))
    load_raw_lines(
        _lines(spark, folder, DEVICE), lake, DEVICE, batch_id=1, clock=utc_now,
        operator=spark.sparkContext.sparkUser(),
    )
    stored = spark.read.parquet(lake.bronze(DEVICE))
    return stored.drop(SOURCE_FILE, BATCH_ID)


def landing_corrupt_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine bad raw lines of both feeds and load only the good ones into bronze.

    The quarantine table is written to a fresh lake and read back; good objects are parsed with
    the feed's declared types and appended to that lake's bronze tables.
    """
    ensure_utc(spark)
    lake = Lake(scratch_dir(spark, "quarantine"))
    lines = landing_lines(spark, folder)
    schema = struct(
        [("feed", "string"), ("file_path", "string"), ("line_no", "int"), ("line", "string"),
         ("reason", "string")]
    )
    for feed in (DEVICE, SUBSCRIPTION):
        bad = raw_json.quarantine(lines, feed)
        append(bad, lake.quarantine(feed), schema=schema)
        good = raw_json.good_lines(lines, feed)
        typed = raw_json.parse_objects(good, feed.record_schema, keep=["file_path"])
        typed = typed.drop(raw_json.CORRUPT).withColumnRenamed("file_path", LANDING_FILE)
        load_bronze(
            typed, lake, feed, batch_id=1, clock=utc_now,
            operator=spark.sparkContext.sparkUser(),
        )
    return functools.reduce(
        DataFrame.unionByName,
        [read_table(spark, lake.quarantine(f), schema) for f in (DEVICE, SUBSCRIPTION)],
    )


def landing_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, each top-level field of the raw lines with the type inference gives it."""
    ensure_utc(spark)
    objects = raw_json.json_objects(landing_lines(spark, folder))
    return raw_json.infer_field_types(objects, ["feed"]).select("feed", "field", "data_type")


def append_without_drift(lines: DataFrame, issues: DataFrame, lake: Lake, feed: FeedSpec) -> None:
    """Append the objects of the feed's files that show no drift to the bronze table.

    Files with any extra, missing or retyped field are rejected whole; the rest are parsed with the
    declared record types and appended (bronze is created on first use).
    """
    spark = lines.sparkSession
    drifting = issues.where(F.col("feed") == feed.name).select("file_path").distinct()
    clean = lines.where(F.col("feed") == feed.name).join(drifting, "file_path", "left_anti")
    objects = raw_json.json_lines(clean).where(~F.col("_malformed"))
    typed = raw_json.parse_objects(objects, feed.record_schema, keep=["file_path"])
    typed = typed.drop(raw_json.CORRUPT).withColumnRenamed("file_path", LANDING_FILE)
    load_bronze(typed, lake, feed, batch_id=1, clock=utc_now,
                operator=spark.sparkContext.sparkUser())


def landing_schema_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of each raw landing file that are extra, missing or of another kind.

    Files without drift are appended to a new lake's bronze tables; drifting files are not.
    """
    ensure_utc(spark)
    lines = landing_lines(spark, folder)
    issues = raw_json.drift(lines, DEVICE).unionByName(raw_json.drift(lines, SUBSCRIPTION))
    lake = Lake(scratch_dir(spark, "drift"))
    for feed in (DEVICE, SUBSCRIPTION):
        append_without_drift(lines, issues, lake, feed)
    return issues


def all_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing file known from the decoded feeds and the raw lines (feed, path, arrival)."""
    d = device_landing(spark, folder).select(
        F.lit(DEVICE.name).alias("feed"), F.col(LANDING_FILE).alias("file_path"), "landed_at"
    )
    s = subscription_landing(spark, folder).select(
        F.lit(SUBSCRIPTION.name).alias("feed"), F.col(LANDING_FILE).alias("file_path"), "landed_at"
    )
    raw = landing_lines(spark, folder).select("feed", "file_path", "landed_at")
    return d.unionByName(s).unionByName(raw).distinct()


def landing_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files without a committed history entry: the next incremental run's work list."""
    ensure_utc(spark)
    committed = (
        load_history(spark, folder)
        .where(F.col("status") == COMMITTED)
        .select("feed", "file_path")
        .distinct()
    )
    return all_landing_files(spark, folder).join(committed, ["feed", "file_path"], "left_anti")


def crashed_batches(history: DataFrame) -> DataFrame:
    """Load runs that took files (started) but did not commit all of them in the same batch."""
    started = history.where(F.col("status") == STARTED)
    committed = history.where(F.col("status") == COMMITTED).select("batch_id", "feed", "file_path")
    per_file = (
        started.groupBy("batch_id", "feed", "file_path")
        .agg(F.min("recorded_at").alias("_first"))
        .join(committed.distinct().withColumn("_done", F.lit(True)),
              ["batch_id", "feed", "file_path"], "left")
    )
    return (
        per_file.groupBy("batch_id", "feed")
        .agg(
            F.count(F.lit(1)).alias("files_started"),
            F.count_if(F.col("_done").isNull()).alias("files_uncommitted"),
            F.min("_first").alias("started_at"),
        )
        .where(F.col("files_uncommitted") > 0)
    )


def landing_crashed_batches(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return crashed_batches(load_history(spark, folder)).select(
        "batch_id", "feed", "files_started", "files_uncommitted", "started_at"
    )


def file_acceptance(lines: DataFrame, feed: FeedSpec) -> DataFrame:
    """Whether each raw file of the feed fits the feed's fixed bronze schema, and its objects.

    A file fails when any line is malformed, any object carries a field outside the record
    columns, or any declared field holds a value that its column can't take.  Lines are judged whole in
    one pass; the per-file verdict is one aggregation.
    """
    checked = raw_json.line_checks(lines, feed)
    bad = F.col("_bad_shape") | F.col("_bad_type") | F.col("_extra")
    per_file = checked.groupBy("file_path").agg(
        F.max(bad).alias("_rejected"), F.sum("_objects").alias("_objects")
    )
    files = lines.where(F.col("feed") == feed.name).select("file_path").distinct()
    rejected = F.coalesce(F.col("_rejected"), F.lit(False))
    return files.join(per_file, "file_path", "left").select(
        "file_path",
        (~rejected).alias("accepted"),
        F.when(~rejected, F.coalesce(F.col("_objects"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("rows_added"),
    )


def bronze_schema_enforcement(spark: SparkSession, folder: str) -> DataFrame:
    """Append raw device files to a bronze table whose schema the regular feed fixed.

    Each file is accepted or rejected whole.  Acceptance depends only on the file and the fixed
    schema, so all accepted files are appended in one write; rejected files leave no row.
    """
    ensure_utc(spark)
    lake = Lake(scratch_dir(spark, "enforce"))
    path = lake.bronze(DEVICE)
    append(device_landing(spark, folder).select(*DEVICE.record_names), path,
           schema=DEVICE.record_schema)
    lines = landing_lines(spark, folder)
    verdict = file_acceptance(lines, DEVICE)
    accepted = verdict.where("accepted").select("file_path")
    good = raw_json.json_lines(
        lines.where(F.col("feed") == DEVICE.name).join(accepted, "file_path", "left_semi")
    )
    rows = raw_json.parse_objects(good, DEVICE.record_schema).drop(raw_json.CORRUPT)
    append(rows, path, schema=DEVICE.record_schema)
    return verdict
