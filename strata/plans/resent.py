"""Replace the rows of landing files that arrive again under their name with other content.

The history keeps a hash of every loaded file's records, so a file sent again unchanged costs one reading of
it.  Changed files are loaded as a new batch.  Its commit takes their earlier rows back, file by file, so no
stored partition is rewritten and readers see either the old rows of a file or the new ones.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.lineage import content_hash
from strata.plans.lake import BATCH_ID, SOURCE_FILE, Lake, file_loads, new_batch_id, read_bronze, read_silver
from strata.plans.layers import load_bronze
from strata.plans.pipeline import promote_pending, rows_of_files
from strata.session import Clock, checkpoint_root, ensure_utc, utc_now
from strata.specs import FEEDS, LANDING_FILE, FeedSpec


def loaded_contents(spark: SparkSession, lake: Lake, feed: FeedSpec) -> DataFrame:
    """The content hash of every loaded file, from its last load; taken from bronze if the history lacks it."""
    newest = F.max(F.struct("recorded_at", BATCH_ID, "content"))
    last = file_loads(spark, lake, feed).groupBy("file_path").agg(newest.alias("load")).select("file_path", "load.*")
    unknown = last.where("content is null").select(F.col("file_path").alias(SOURCE_FILE), BATCH_ID)
    if not unknown.isEmpty():
        rows = read_bronze(spark, lake, feed).join(unknown, [SOURCE_FILE, BATCH_ID], "left_semi")
        held = rows.groupBy(F.col(SOURCE_FILE).alias("file_path")).agg(content_hash(rows, feed.record_names).alias("held"))
        last = last.join(held, "file_path", "left").withColumn("content", F.coalesce("content", "held"))
    return last.select("file_path", F.col("content").alias("loaded"))


def changed_files(landing: DataFrame, lake: Lake, feed: FeedSpec) -> DataFrame:
    """Files (``file_path``) in ``landing`` that were loaded with other records; files never loaded are not among them."""
    arrived = landing.groupBy(F.col(LANDING_FILE).alias("file_path")).agg(content_hash(landing, feed.record_names).alias("content"))
    both = arrived.join(loaded_contents(landing.sparkSession, lake, feed), "file_path")
    return both.where(~F.col("content").eqNullSafe(F.col("loaded"))).select("file_path")


def _silver_rows(spark: SparkSession, lake: Lake, feed: FeedSpec, files: DataFrame, name: str) -> DataFrame:
    rows = read_silver(spark, lake, feed).groupBy(F.col(SOURCE_FILE).alias("file_path")).agg(F.count(F.lit(1)).alias(name))
    return files.join(rows, "file_path", "left").fillna(0, name)


def replace_resent(
    spark: SparkSession, lake: Lake, landings: dict[str, DataFrame], *, clock: Clock = utc_now, operator: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Replace the rows of changed files in bronze and silver, and refresh gold.

    Records are compared over the declared columns of their feed.  Files that hold what was loaded keep their
    rows, and new files are left to the next incremental run.  If nothing has changed, nothing is
    written.  A replacement that stopped before silver is finished by the next call or incremental run.

    Returns one row per changed file: ``feed``, ``landing_file`` and its rows in silver before and after.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    operator = operator or spark.sparkContext.sparkUser()
    batch, changed = new_batch_id(), {}
    for name, landing in landings.items():
        feed = FEEDS[name]
        files = changed_files(landing, lake, feed).checkpoint()
        if files.isEmpty():
            continue
        changed[name] = _silver_rows(spark, lake, feed, files, "rows_before").checkpoint()
        rows = rows_of_files(landing, files)
        earlier = file_loads(spark, lake, feed).join(files, "file_path", "left_semi").select(BATCH_ID, "file_path").distinct()
        load_bronze(rows, lake, feed, batch_id=batch, clock=clock, operator=operator, replaces=earlier)
    promote_pending(spark, lake, list(landings), bool(changed), clock=clock, database=database)
    reports = [
        _silver_rows(spark, lake, FEEDS[name], before, "rows_after").select(
            F.lit(name).alias("feed"), F.col("file_path").alias(LANDING_FILE), "rows_before", "rows_after"
        )
        for name, before in changed.items()
    ]
    empty = spark.createDataFrame([], "feed string, landing_file string, rows_before bigint, rows_after bigint")
    return functools.reduce(DataFrame.unionByName, reports, empty)
