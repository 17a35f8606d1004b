"""Layer loads and whole-job reruns over a folder of feed tables, each into a fresh lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.lake import Lake, read_bronze, read_silver
from strata.plans.layers import GOLD_ORDER, load_bronze, promote_silver, read_gold
from strata.plans.erasure import erase_users
from strata.plans.pipeline import run_full
from strata.plans.repair import repair_reruns
from strata.session import ensure_utc, scratch_dir, utc_now
from strata.sources.landing import device_landing, read_named_table, subscription_landing
from strata.specs import BRONZE_LINEAGE, DEVICE, SUBSCRIPTION, FeedSpec

RERUNS = 3


def _landing(spark: SparkSession, folder: str, feed: FeedSpec) -> DataFrame:
    return device_landing(spark, folder) if feed is DEVICE else subscription_landing(spark, folder)


def bronze_load(spark: SparkSession, folder: str, feed: FeedSpec) -> tuple[Lake, DataFrame]:
    """Load every landing row of ``feed`` into the bronze table of a new lake."""
    ensure_utc(spark)
    lake = Lake(scratch_dir(spark, f"bronze-{feed.table}"))
    load_bronze(_landing(spark, folder, feed), lake, feed, batch_id=1, clock=utc_now,
                operator=spark.sparkContext.sparkUser())
    bronze = read_bronze(spark, lake, feed)
    return lake, bronze.select(*feed.record_names, *[n for n, _ in BRONZE_LINEAGE])


def landing_to_bronze_devices(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_load(spark, folder, DEVICE)[1]


def landing_to_bronze_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_load(spark, folder, SUBSCRIPTION)[1]


def silver_load(spark: SparkSession, folder: str, feed: FeedSpec) -> DataFrame:
    """Load a feed into bronze, promote it to silver, and read silver back."""
    lake, _ = bronze_load(spark, folder, feed)
    promote_silver(spark, lake, feed, batch_id=1, clock=utc_now)
    return read_silver(spark, lake, feed).select(*[n for n, _ in feed.silver_columns])


def bronze_to_silver_devices(spark: SparkSession, folder: str) -> DataFrame:
    return silver_load(spark, folder, DEVICE)


def bronze_to_silver_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return silver_load(spark, folder, SUBSCRIPTION)


def stored_counts(spark: SparkSession, lake: Lake) -> list[tuple[str, int]]:
    """Rows of every stored table of a lake (visible batches for bronze and silver)."""
    counts = [
        ("bronze_devices", read_bronze(spark, lake, DEVICE).count()),
        ("bronze_subscriptions", read_bronze(spark, lake, SUBSCRIPTION).count()),
        ("silver_devices", read_silver(spark, lake, DEVICE).count()),
        ("silver_subscriptions", read_silver(spark, lake, SUBSCRIPTION).count()),
    ]
    counts += [(name, read_gold(spark, lake, name).count()) for name in GOLD_ORDER]
    return counts


def _landings(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"device": device_landing(spark, folder), "subscription": subscription_landing(spark, folder)}


def full_mode_rerun_growth(spark: SparkSession, folder: str, runs: int = RERUNS) -> DataFrame:
    """Run the full-mode job ``runs`` times on unchanged landing; table sizes per run."""
    ensure_utc(spark)
    lake, landings = Lake(scratch_dir(spark, "reruns")), _landings(spark, folder)
    rows = []
    for run in range(1, runs + 1):
        run_full(spark, lake, landings, clock=utc_now)
        rows += [(run, name, n) for name, n in stored_counts(spark, lake)]
    return spark.createDataFrame(rows, "run int, table_name string, row_count bigint")


def _before_and_after(spark: SparkSession, before: list[tuple[str, int]], lake: Lake) -> DataFrame:
    after = dict(stored_counts(spark, lake))
    rows = [(name, n, after[name]) for name, n in before]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def repair_full_mode_lake(spark: SparkSession, folder: str, runs: int = RERUNS) -> DataFrame:
    """Table sizes after ``runs`` full-mode runs on unchanged landing, and after taking the copies out."""
    ensure_utc(spark)
    lake, landings = Lake(scratch_dir(spark, "repair")), _landings(spark, folder)
    for _ in range(runs):
        run_full(spark, lake, landings, clock=utc_now)
    before = stored_counts(spark, lake)
    repair_reruns(spark, lake)
    return _before_and_after(spark, before, lake)


def erase_cancelled_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase all users who cancelled a subscription from a lake; table sizes before and after."""
    ensure_utc(spark)
    lake = Lake(scratch_dir(spark, "erase"))
    run_full(spark, lake, _landings(spark, folder), clock=utc_now)
    before = stored_counts(spark, lake)
    notices = read_named_table(spark, folder, "cancellations").select(F.col("subscription_id").alias("id"))
    erase_users(spark, lake, subscription_landing(spark, folder).join(notices, "id", "left_semi").select("user_id"))
    return _before_and_after(spark, before, lake)
