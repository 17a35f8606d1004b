"""Analytic summaries of the two feeds.

Every summary is a grouped aggregation with map-side partial aggregation.  Summaries of the one big
table (device rows x subscription rows per user) never build the table: they aggregate each side
per user first and multiply counts, so their cost follows the input, not the join's fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import epoch_ms_to_date, timestamp_to_epoch_ms
from strata.functions.keys import manufacturer_key, platform_key, serial_key
from strata.operators.ranking import count_histogram, ranks_of_counts

DAY_MS = 86_400_000


def _count() -> Column:
    return F.count(F.lit(1))


def _with_total(df: DataFrame, col: str, total_col: str) -> DataFrame:
    """Attach the column total as a broadcast one-row aggregate (no single-partition window)."""
    total = df.agg(F.sum(col).alias(total_col))
    return df.crossJoin(F.broadcast(total))


def obt_by_plan_and_platform(devices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Pairs of the one big table and distinct users per (plan, platform), raw values."""
    d = (
        devices.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "platform")
        .agg(_count().alias("_d"))
    )
    s = (
        subscriptions.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "plan")
        .agg(_count().alias("_s"))
    )
    cells = d.join(s, "user_id", "inner")
    return cells.groupBy("plan", "platform").agg(
        F.sum(F.col("_d") * F.col("_s")).alias("obt_rows"),
        F.countDistinct("user_id").alias("users"),
    )


def obt_fanout_by_user(devices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per user present in both feeds: device rows, subscription rows, their product and share."""
    d = devices.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(_count().alias("device_rows"))
    s = (
        subscriptions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(_count().alias("subscription_rows"))
    )
    both = d.join(s, "user_id", "inner").withColumn(
        "obt_rows", F.col("device_rows") * F.col("subscription_rows")
    )
    with_total = _with_total(both, "obt_rows", "_total")
    return with_total.select(
        "user_id",
        "device_rows",
        "subscription_rows",
        "obt_rows",
        (F.col("obt_rows") / F.col("_total")).cast("double").alias("share"),
    )


def daily_active_devices_by_platform(devices: DataFrame) -> DataFrame:
    """Distinct serials and rows per (event date, normalised platform); undated rows left out."""
    keyed = devices.select(
        epoch_ms_to_date("dt_current_timestamp").alias("event_date"),
        platform_key("platform").alias("platform_key"),
        serial_key("serial_number").alias("serial_key"),
    ).where(F.col("event_date").isNotNull())
    return keyed.groupBy("event_date", "platform_key").agg(
        F.countDistinct("serial_key").alias("devices"), _count().alias("rows")
    )


def share_within(df: DataFrame, group: str, cell: list[str], rows: str = "rows") -> DataFrame:
    """Rows per cell and each cell's share of its ``group``'s rows.

    The group total is a window over the already aggregated cells (a handful per group), so the
    input is scanned once and a hot group costs no more than its number of cells.
    """
    cells = df.groupBy(group, *[c for c in cell if c != group]).agg(_count().alias(rows))
    total = F.sum(rows).over(Window.partitionBy(group))
    return cells.withColumn("share", (F.col(rows) / total).cast("double"))


def payment_method_share_by_status(subscriptions: DataFrame) -> DataFrame:
    """Rows per (payment method, status) and their share of the payment method's rows."""
    return share_within(subscriptions, "payment_method", ["payment_method", "status"]).select(
        "payment_method", "status", "rows", "share"
    )


def version_adoption_by_model(devices: DataFrame) -> DataFrame:
    """Rows per (model, version) and their share of the model's rows."""
    return share_within(devices, "model", ["model", "version"]).select(
        "model", "version", "rows", "share"
    )


def distinct_users_per_payment_method(subscriptions: DataFrame) -> DataFrame:
    """Exact distinct non-null subscribers and rows per payment method."""
    return subscriptions.groupBy("payment_method").agg(
        F.countDistinct("user_id").alias("users"), _count().alias("rows")
    )


def device_count_distribution(devices: DataFrame) -> DataFrame:
    """Users per device-row count, with the rank that count gets in the user ranking."""
    counts = devices.groupBy("user_id").agg(_count().alias("device_count"))
    return ranks_of_counts(count_histogram(counts, "device_count", "users"), "device_count").select(
        "device_count", "users", "rank"
    )


def user_platform_mix(devices: DataFrame) -> DataFrame:
    """Per user: distinct platforms, rows, and the most used platform (ties: alphabetical)."""
    keyed = devices.where(F.col("user_id").isNotNull() & F.col("platform").isNotNull()).select(
        "user_id", platform_key("platform").alias("platform_key")
    )
    per = keyed.groupBy("user_id", "platform_key").agg(_count().alias("_n"))
    # min over (-rows, key) picks the most rows, then the alphabetically first key.
    return per.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("platforms"),
        F.sum("_n").alias("device_rows"),
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("platform_key").alias("k")))["k"].alias(
            "main_platform"
        ),
    )


def subscriptions_per_day(subscriptions: DataFrame) -> DataFrame:
    """Records, distinct ids and distinct subscribers per event date (null date is one row)."""
    return (
        subscriptions.withColumn("event_date", epoch_ms_to_date("dt_current_timestamp"))
        .groupBy("event_date")
        .agg(
            _count().alias("records"),
            F.countDistinct("id").alias("ids"),
            F.countDistinct("user_id").alias("users"),
        )
    )


def keys_without_match(left: DataFrame, right: DataFrame, key: str, rows_col: str) -> DataFrame:
    """Non-null keys of ``left`` absent from ``right``, with their row counts in ``left``."""
    counts = left.where(F.col(key).isNotNull()).groupBy(key).agg(_count().alias(rows_col))
    other = right.where(F.col(key).isNotNull()).select(key).distinct()
    return counts.join(other, key, "left_anti")


def devices_without_subscription(devices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return keys_without_match(devices, subscriptions, "user_id", "device_rows")


def subscriptions_without_devices(devices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return keys_without_match(subscriptions, devices, "user_id", "subscription_rows")


def null_profile(df: DataFrame, feed: str) -> DataFrame:
    """Null rows per column in one pass over ``df``; one output row per column."""
    cols = df.columns
    agg = df.agg(
        _count().alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', `_n{i}`" for i, c in enumerate(cols))
    return agg.selectExpr(
        f"'{feed}' AS feed", f"stack({len(cols)}, {pairs}) AS (column_name, null_rows)", "_total"
    ).select(
        "feed",
        "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        F.col("_total").cast("bigint").alias("total_rows"),
    )


def late_rows_by_file(devices: DataFrame, threshold_ms: int = DAY_MS) -> DataFrame:
    """Per landing file, rows whose event time lies more than ``threshold_ms`` before arrival."""
    lateness = timestamp_to_epoch_ms("landed_at") - F.col("dt_current_timestamp")
    late = devices.select("landing_file", lateness.alias("lateness_ms")).where(
        F.col("lateness_ms") > threshold_ms
    )
    return late.groupBy("landing_file").agg(
        _count().alias("late_rows"), F.max("lateness_ms").alias("max_lateness_ms")
    )


def manufacturer_groups(devices: DataFrame) -> DataFrame:
    """Rows and raw spellings per normalised maker name.

    Rows are first counted per raw spelling (a partial aggregation), so the normalisation runs
    once per distinct spelling rather than once per row.
    """
    spellings = devices.groupBy("manufacturer").agg(_count().alias("_rows"))
    keyed = spellings.withColumn("manufacturer_key", manufacturer_key("manufacturer"))
    return keyed.groupBy("manufacturer_key").agg(
        F.sum("_rows").alias("device_rows"), F.count("manufacturer").alias("spellings")
    )


def file_inventory(landing: DataFrame, feed: str) -> DataFrame:
    """Per landing file: rows, distinct ids and users, event-time range and arrival time."""
    return landing.groupBy("landing_file").agg(
        F.lit(feed).alias("feed"),
        _count().alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.countDistinct("user_id").alias("users"),
        F.min("dt_current_timestamp").alias("min_event_ms"),
        F.max("dt_current_timestamp").alias("max_event_ms"),
        F.min("landed_at").alias("landed_at"),
    ).select(
        "feed", "landing_file", "rows", "distinct_ids", "users", "min_event_ms", "max_event_ms",
        "landed_at",
    )

