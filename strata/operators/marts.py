"""Silver projections and the four gold marts, as DataFrame -> DataFrame functions.

Inputs are silver-shaped frames (record columns plus lineage); load-time stamping and storage
happen in :mod:`strata.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import date_parts, epoch_ms_to_date
from strata.operators.joins import skew_join
from strata.operators.ranking import rank_groups_by_count
from strata.specs import BRONZE_LINEAGE, FeedSpec

OBT_DEVICE_COLUMNS = [
    "user_id",
    "manufacturer",
    "model",
    "platform",
    "version",
    "build_number",
    "serial_number",
]
OBT_SUBSCRIPTION_COLUMNS = ["payment_method", "payment_term", "plan", "status"]
OBT_COLUMNS = OBT_DEVICE_COLUMNS + OBT_SUBSCRIPTION_COLUMNS


def silver_projection(bronze: DataFrame, feed: FeedSpec) -> DataFrame:
    """The fixed silver column list: record columns then the six bronze lineage columns.

    A listed column missing from bronze raises here, before anything is written; unlisted bronze
    columns (extra feed fields, corrupt-record text) are dropped.
    """
    wanted = feed.record_names + [n for n, _ in BRONZE_LINEAGE]
    missing = [c for c in wanted if c not in bronze.columns]
    if missing:
        raise ValueError(f"bronze {feed.table} lacks silver columns: {missing}")
    return bronze.select(*wanted)


def obt(devices: DataFrame, subscriptions: DataFrame, *, rows_per_split: int = 2_000_000) -> DataFrame:
    """One big table: every device row paired with every subscription row of the same user.

    Many-to-many inner join on ``user_id``; null and unmatched keys drop out; repeated rows repeat
    pairs.  The pairs of heavy users are dealt over many tasks (see :mod:`strata.operators.joins`).
    """
    time = "dt_current_timestamp"
    d = devices.select(*OBT_DEVICE_COLUMNS, time)
    s = subscriptions.select("user_id", *OBT_SUBSCRIPTION_COLUMNS, time)
    return skew_join(d, s, "user_id", spread_by=(time,), rows_per_split=rows_per_split).select(*OBT_COLUMNS)


def partnerships(subscriptions: DataFrame) -> DataFrame:
    """Subscription rows per payment method (null is a group), largest first.

    ``purchases_per_user_id`` counts rows whatever their status or user, despite its name.
    """
    return (
        subscriptions.groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("purchases_per_user_id"))
        .select("purchases_per_user_id", "payment_method")
        .orderBy(F.col("purchases_per_user_id").desc())
    )


def devices_per_user(devices: DataFrame) -> DataFrame:
    """Device rows per ``user_id`` (null is a group) as ``device_count``; rows, not devices."""
    return devices.groupBy("user_id").agg(F.count(F.lit(1)).alias("device_count"))


def device_count_ranking(devices: DataFrame) -> DataFrame:
    """Every user with its device-row count and competition rank by that count (1, 1, 3)."""
    ranked = rank_groups_by_count(devices_per_user(devices), "device_count", "rank")
    return ranked.select("user_id", "device_count", "rank")


def gold_devices(devices: DataFrame) -> DataFrame:
    """Row-for-row device copy with the event date, its parts and the two earlier load times."""
    with_date = devices.withColumn("dt_current", epoch_ms_to_date("dt_current_timestamp"))
    return with_date.select(
        *OBT_DEVICE_COLUMNS,
        "dt_current",
        *[c.alias(n) for n, c in date_parts("dt_current").items()],
        "bronze_ingestion_time",
        "silver_ingestion_time",
    )


def distinct_event_dates(df: DataFrame, ms_col: str = "dt_current_timestamp") -> DataFrame:
    """Distinct event dates of a feed as ``date_time`` (null is one row), a load check."""
    return df.select(epoch_ms_to_date(ms_col).alias("date_time")).distinct()


def sort_desc(df: DataFrame, col: str) -> DataFrame:
    """Sort by one column descending; ties keep no particular order."""
    return df.orderBy(F.col(col).desc())


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows; repeatable only when ``order_by`` gives a total order."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
