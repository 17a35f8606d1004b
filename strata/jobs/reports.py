"""Analytic reports over a folder of feed tables.

Each function takes a SparkSession and the folder holding the feed tables and returns a DataFrame
computed over every row of the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import dedup, profiles
from strata.plans.lake import Lake
from strata.session import ensure_utc, scratch_dir
from strata.sinks.tables import overwrite, read_table, replace_whole, stored_versions
from strata.sources.landing import device_landing, subscription_landing
from strata.specs import DEVICE, SUBSCRIPTION, struct

LATEST_ORDER = ["dt_current_timestamp", "landed_at", "landing_file"]


def _feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return device_landing(spark, folder), subscription_landing(spark, folder)


def obt_by_plan_and_platform(spark: SparkSession, folder: str) -> DataFrame:
    d, s = _feeds(spark, folder)
    return profiles.obt_by_plan_and_platform(d, s)


def obt_fanout_by_user(spark: SparkSession, folder: str) -> DataFrame:
    d, s = _feeds(spark, folder)
    return profiles.obt_fanout_by_user(d, s)


def daily_active_devices_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    d, _ = _feeds(spark, folder)
    return profiles.daily_active_devices_by_platform(d)


def latest_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Latest record per subscription id (greatest event time, then arrival, then file)."""
    keep = SUBSCRIPTION.record_names + ["landed_at"]
    return dedup.latest_by_key(
        subscriptions.select(*keep, "landing_file"), "id", LATEST_ORDER, keep
    )


def latest_devices(devices: DataFrame) -> DataFrame:
    """Latest record per device record id."""
    keep = DEVICE.record_names + ["landed_at"]
    return dedup.latest_by_key(devices.select(*keep, "landing_file"), "id", LATEST_ORDER, keep)


def subscriptions_by_plan_and_status(spark: SparkSession, folder: str) -> DataFrame:
    _, s = _feeds(spark, folder)
    kept = ["plan", "status"]  # of rows that tie, the greatest plan counts, then the greatest status
    latest = dedup.latest_by_key(s, "id", [*LATEST_ORDER, *kept], kept)
    return latest.groupBy("plan", "status").agg(F.count(F.lit(1)).alias("subscriptions"))


def payment_method_share_by_status(spark: SparkSession, folder: str) -> DataFrame:
    _, s = _feeds(spark, folder)
    return profiles.payment_method_share_by_status(s)


def distinct_users_per_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    _, s = _feeds(spark, folder)
    return profiles.distinct_users_per_payment_method(s)


def device_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    d, _ = _feeds(spark, folder)
    return profiles.device_count_distribution(d)


def user_platform_mix(spark: SparkSession, folder: str) -> DataFrame:
    d, _ = _feeds(spark, folder)
    return profiles.user_platform_mix(d)


def subscriptions_per_day(spark: SparkSession, folder: str) -> DataFrame:
    _, s = _feeds(spark, folder)
    return profiles.subscriptions_per_day(s)


def version_adoption_by_model(spark: SparkSession, folder: str) -> DataFrame:
    d, _ = _feeds(spark, folder)
    return profiles.version_adoption_by_model(d)


def devices_without_subscription(spark: SparkSession, folder: str) -> DataFrame:
    d, s = _feeds(spark, folder)
    return profiles.devices_without_subscription(d, s)


def subscriptions_without_devices(spark: SparkSession, folder: str) -> DataFrame:
    d, s = _feeds(spark, folder)
    return profiles.subscriptions_without_devices(d, s)


def null_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    d, s = _feeds(spark, folder)
    return profiles.null_profile(d, "device").unionByName(profiles.null_profile(s, "subscription"))


def late_device_rows(spark: SparkSession, folder: str) -> DataFrame:
    d, _ = _feeds(spark, folder)
    return profiles.late_rows_by_file(d)


def manufacturer_name_normalization(spark: SparkSession, folder: str) -> DataFrame:
    d, _ = _feeds(spark, folder)
    return profiles.manufacturer_groups(d)


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    d, s = _feeds(spark, folder)
    return profiles.file_inventory(d, "device").unionByName(
        profiles.file_inventory(s, "subscription")
    )


def exact_duplicate_device_rows(spark: SparkSession, folder: str) -> DataFrame:
    d, _ = _feeds(spark, folder)
    cols = DEVICE.record_names + ["landing_file", "landed_at"]
    return dedup.exact_duplicates(d.select(*cols), cols)


def redelivered_device_records(spark: SparkSession, folder: str) -> DataFrame:
    d, _ = _feeds(spark, folder)
    found = dedup.redelivered_records(d, DEVICE.record_names)
    return found.select("id", "uid", "dt_current_timestamp", "files", "first_landed_at",
                        "last_landed_at")


def silver_devices_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated silver device table into a new lake and read it back."""
    d, _ = _feeds(spark, folder)
    lake = Lake(scratch_dir(spark, "dedup"))
    path = f"{lake.root}/silver/devices_dedup"
    table = dedup.distinct_records(d, DEVICE.record_names)
    overwrite(table, path, schema=struct(DEVICE.record + [("first_landed_at", "timestamp")]))
    return read_table(spark, path, struct(DEVICE.record + [("first_landed_at", "timestamp")]))


def read_state(spark: SparkSession, root: str, columns: list[tuple[str, str]]) -> DataFrame:
    """The latest completed version of a current-state table (empty when there is none).

    The table also keeps each record's landing file, the last tie-break of a merge.
    """
    versions = stored_versions(spark, root)
    path = f"{root}/version={versions[-1]}" if versions else f"{root}/version=0"
    return read_table(spark, path, struct(columns + [("landing_file", "string")]))


def merge_state(spark: SparkSession, updates: DataFrame, root: str, columns: list[tuple[str, str]]) -> int:
    """Upsert ``updates`` into the current-state table under ``root``; returns the new version.

    Ids not in the table are inserted; an id already present is replaced only by a newer record
    (event time, then arrival, then file).  Each merge reads the latest version and writes the next
    one beside it, so a merge never reads and overwrites the same files, and a failed merge leaves
    the previous version current.
    """
    stored = columns + [("landing_file", "string")]
    keep = [n for n, _ in stored]
    versions = stored_versions(spark, root)
    current = read_state(spark, root, columns) if versions else None
    merged = dedup.upsert_latest(current, updates.select(*keep), "id", LATEST_ORDER, keep)
    return replace_whole(merged, root, schema=struct(stored))


def _state_report(spark: SparkSession, updates: DataFrame, columns, label: str) -> DataFrame:
    root = f"{scratch_dir(spark, label)}/state"
    merge_state(spark, updates, root, columns)
    return read_state(spark, root, columns).drop("landing_file")


def latest_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every device report into a new current-state table by id and read it back."""
    d, _ = _feeds(spark, folder)
    return _state_report(spark, d, DEVICE.record + [("landed_at", "timestamp")], "device-state")


def latest_subscription_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every subscription record into a new current-state table by id and read it back."""
    _, s = _feeds(spark, folder)
    return _state_report(spark, s, SUBSCRIPTION.record + [("landed_at", "timestamp")],
                         "subscription-state")
