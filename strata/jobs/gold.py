"""Gold reports over a folder of feed tables.

Each function takes a SparkSession and the folder holding ``device_feed.parquet`` and
``subscription_feed.parquet`` and returns a DataFrame.  The gold tables are built the way the
pipeline builds them: the feeds go through bronze and silver into a fresh lake under the session's
checkpoint folder, gold is written from silver, and the stored table is read back.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import marts
from strata.operators.ranking import top_groups_by_rank
from strata.plans.lake import Lake
from strata.plans.layers import GOLD_ORDER, GOLD_SPECS, read_gold, refresh_gold
from strata.plans.pipeline import run_full
from strata.session import Clock, ensure_utc, scratch_dir, utc_now
from strata.sources.landing import device_landing, subscription_landing

TOP_K = 10


def build_lake(
    spark: SparkSession,
    folder: str,
    *,
    clock: Clock = utc_now,
    label: str = "lake",
    feeds: tuple[str, ...] = ("device", "subscription"),
    tables: tuple[str, ...] = GOLD_ORDER,
    declare: bool = False,
) -> Lake:
    """Run the job once into a new lake: the given feeds through bronze and silver, then the
    given gold tables.  With ``declare`` the gold tables are first declared in a catalog
    database named after the lake."""
    ensure_utc(spark)
    lake = Lake(scratch_dir(spark, label))
    readers = {"device": device_landing, "subscription": subscription_landing}
    landings = {name: readers[name](spark, folder) for name in feeds}
    database = lake_database(lake) if declare else None
    run_full(spark, lake, landings, clock=clock, gold_tables=tables, database=database)
    return lake


def lake_database(lake: Lake) -> str:
    """A catalog database name unique to a lake folder."""
    return "gold_" + lake.root.rsplit("-", 1)[-1]


def gold_obt(spark: SparkSession, folder: str) -> DataFrame:
    """Device rows paired with subscription rows of the same user, from the stored gold table."""
    return read_gold(spark, build_lake(spark, folder, label="obt", tables=("obt",)), "obt")


def gold_partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription rows per payment method, largest first."""
    lake = build_lake(
        spark, folder, label="partnerships", feeds=("subscription",), tables=("partnerships",)
    )
    return marts.sort_desc(read_gold(spark, lake, "partnerships"), "purchases_per_user_id")


def gold_devices_count_by_users(spark: SparkSession, folder: str) -> DataFrame:
    """Device rows per user with the competition rank of every user."""
    lake = build_lake(
        spark, folder, label="counts", feeds=("device",), tables=("devices_count_by_users",)
    )
    return read_gold(spark, lake, "devices_count_by_users")


def gold_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Row-for-row gold device table laid out by event year, month and day."""
    lake = build_lake(spark, folder, label="devices", feeds=("device",), tables=("devices",))
    return read_gold(spark, lake, "devices")


def device_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct event dates of the device feed."""
    ensure_utc(spark)
    return marts.distinct_event_dates(device_landing(spark, folder))


def subscription_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct event dates of the subscription feed."""
    ensure_utc(spark)
    return marts.distinct_event_dates(subscription_landing(spark, folder))


def device_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's device-row count and rank, computed straight from the feed (no writes)."""
    return marts.device_count_ranking(device_landing(spark, folder))


def top_users_by_device_count(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Users whose device-count rank is at most ``k``, ties included, ordered by rank."""
    counts = marts.devices_per_user(device_landing(spark, folder))
    top = top_groups_by_rank(counts, "device_count", k)
    return top.select("user_id", "device_count", "rank").orderBy("rank")


def gold_devices_partition_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Stored year/month/day partitions of gold devices and the rows each holds."""
    lake = build_lake(spark, folder, label="layout", feeds=("device",), tables=("devices",))
    stored = read_gold(spark, lake, "devices")
    return stored.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


def silver_to_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each gold table after a refresh from silver (tables declared first)."""
    lake = build_lake(spark, folder, label="refresh", declare=True)
    return gold_row_counts(spark, lake)


def gold_row_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Row count of every stored gold table, one row per table."""
    parts = [
        read_gold(spark, lake, name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("gold_table"), "row_count")
        for name in GOLD_ORDER
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)


def gold_overwrite_later_day(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh gold on two days in a row; only the later load date may remain."""
    day1 = _dt.datetime(2025, 1, 5, 12, 0, tzinfo=_dt.timezone.utc)
    day2 = _dt.datetime(2025, 1, 6, 12, 0, tzinfo=_dt.timezone.utc)
    lake = build_lake(spark, folder, clock=lambda: day1, label="later-day")
    refresh_gold(spark, lake, clock=lambda: day2)
    parts = []
    for name in ("obt", "partnerships", "devices_count_by_users"):
        stored = read_gold(spark, lake, name)
        parts.append(
            stored.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("gold_table"), "date", "rows"
            )
        )
    return _union(parts)


def gold_table_declarations(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the four gold tables in a catalog database, fill them from the feeds, and describe them.

    One row per (table, column) as the catalog holds it: type, whether it partitions the table, the
    expression that generates it (the load date), and how many rows and non-null values the filled
    table shows.  The database is named after the new lake, so runs never collide.
    """
    lake = build_lake(spark, folder, label="declared", declare=True)
    database = lake_database(lake)
    parts = []
    for name in GOLD_ORDER:
        generated = GOLD_SPECS[name].generated_map
        columns = spark.catalog.listColumns(f"{database}.{name}")
        filled = spark.table(f"{database}.{name}").agg(
            F.count(F.lit(1)).alias("rows"),
            F.array(*[
                F.struct(
                    F.lit(c.name).alias("column_name"), F.lit(c.dataType).alias("data_type"), F.lit(bool(c.isPartition)).alias("is_partition"),
                    F.lit(generated.get(c.name)).cast("string").alias("generated_as"), F.count(c.name).alias("filled"),
                )
                for c in columns
            ]).alias("columns"),
        )
        parts.append(filled.select(F.lit(name).alias("table_name"), "rows", F.inline("columns")))
    return _union(parts)
