"""Layout of a lake folder and the processed-file history that commits its batches.

Bronze and silver tables are partitioned by ``batch_id``, one partition per load run, and every
stored row keeps the landing file it came from.  A batch becomes visible only when the history
holds a ``committed`` entry for it (bronze) or the silver commit table names it (silver), and none that
takes it back (``retracted``).  A run
that stops between writing its rows and committing them therefore leaves an invisible partition:
readers never see it, and the retry loads the same files under a new batch id.  The history is
tiny next to the data (one row per file and run), so the committed batch ids are broadcast to
prune partitions.
"""

from __future__ import annotations

import datetime as _dt
import random
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.lineage import ingestion_time
from strata.sinks.tables import append_entries, read_table, table_exists
from strata.specs import FeedSpec, struct

BATCH_ID = "batch_id"
SOURCE_FILE = "landing_file"

HISTORY_COLUMNS = [
    ("batch_id", "bigint"),
    ("feed", "string"),
    ("file_path", "string"),
    ("status", "string"),
    ("recorded_at", "timestamp"),
    ("rows", "bigint"),
    ("content", "string"),
]
HISTORY_SCHEMA = struct(HISTORY_COLUMNS)

SILVER_COMMIT_COLUMNS = [
    ("batch_id", "bigint"),
    ("feed", "string"),
    ("recorded_at", "timestamp"),
    ("retracted", "boolean"),
    ("file_path", "string"),
    ("replaced_by", "bigint"),
]
SILVER_COMMIT_SCHEMA = struct(SILVER_COMMIT_COLUMNS)

#: Which silver partitions a version of a gold table covers; ``part`` names what was added to it later.
GOLD_COMMIT_SCHEMA = struct([
    ("gold_table", "string"), ("version", "int"), ("part", "string"), ("feed", "string"), ("batch_id", "bigint"),
    ("recorded_at", "timestamp"),
])

STARTED = "started"
COMMITTED = "committed"
#: Takes a whole batch back: its rows are no longer visible.
RETRACTED = "retracted"
#: Takes one file of a batch back, as a later batch holds what arrived again under its name.
REPLACED = "replaced"

GOLD_TABLES = ("obt", "partnerships", "devices_count_by_users", "devices")


@dataclass(frozen=True)
class Lake:
    """Paths of every table under one lake root (any Hadoop URI)."""

    root: str

    def bronze(self, feed: FeedSpec) -> str:
        return f"{self.root}/bronze/{feed.table}"

    def silver(self, feed: FeedSpec) -> str:
        return f"{self.root}/silver/{feed.table}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def quarantine(self, feed: FeedSpec) -> str:
        return f"{self.root}/quarantine/{feed.table}"

    @property
    def erased(self) -> str:
        return f"{self.root}/_history/erased_users"

    @property
    def gold_commits(self) -> str:
        return f"{self.root}/_history/gold_commits"

    @property
    def history(self) -> str:
        return f"{self.root}/_history/load_history"

    @property
    def silver_commits(self) -> str:
        return f"{self.root}/_history/silver_commits"


def read_history(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.history, HISTORY_SCHEMA)


def read_silver_commits(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.silver_commits, SILVER_COMMIT_SCHEMA)


def append_history(entries: DataFrame, lake: Lake) -> None:
    """Append history entries (columns as HISTORY_COLUMNS; ``rows`` may be absent)."""
    append_entries(entries, lake.history, schema=HISTORY_SCHEMA)


def history_entries(
    files: DataFrame,
    *,
    batch_id: int | Column,
    feed: str,
    status: str,
    recorded_at: _dt.datetime,
    rows_col: str | None = None,
) -> DataFrame:
    """History rows for a frame of files (column ``file_path``, optional row counts and ``content``)."""
    rows = F.col(rows_col).cast("bigint") if rows_col else F.lit(None).cast("bigint")
    return files.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(feed).alias("feed"),
        F.col("file_path"),
        F.lit(status).alias("status"),
        ingestion_time(recorded_at).alias("recorded_at"),
        rows.alias("rows"),
        *(["content"] if "content" in files.columns else []),
    )


def new_batch_id() -> int:
    """An id for one run: greater than those of earlier runs, and not shared by runs at the same time."""
    return (time.time_ns() // 1_000_000 << 21) + random.SystemRandom().randrange(1 << 21)


def committed_batches(spark: SparkSession, lake: Lake, feed: FeedSpec) -> DataFrame:
    """Batch ids of ``feed`` with a committed history entry that have not been taken back."""
    own = read_history(spark, lake).where(F.col("feed") == feed.name).groupBy("batch_id")
    status = own.agg(*(F.bool_or(F.col("status") == s).alias(s) for s in (COMMITTED, RETRACTED)))
    return status.where(F.col(COMMITTED) & ~F.col(RETRACTED)).select("batch_id")


def promoted_batches(spark: SparkSession, lake: Lake, feed: FeedSpec) -> DataFrame:
    """Batch ids of ``feed`` whose silver partition has been committed and not taken back."""
    own = read_silver_commits(spark, lake).where((F.col("feed") == feed.name) & F.col("file_path").isNull()).groupBy("batch_id")
    return own.agg(F.bool_or(F.coalesce("retracted", F.lit(False))).alias("gone")).where(~F.col("gone")).select("batch_id")


def replaced_files(spark: SparkSession, lake: Lake, feed: FeedSpec) -> DataFrame:
    """Files of bronze batches (``batch_id``, ``file_path``) that were replaced by a later load."""
    history = read_history(spark, lake).where((F.col("feed") == feed.name) & (F.col("status") == REPLACED))
    return history.select(BATCH_ID, "file_path").distinct()


def file_loads(spark: SparkSession, lake: Lake, feed: FeedSpec) -> DataFrame:
    """Committed history entries of ``feed`` for the files whose rows readers see in bronze."""
    loads = read_history(spark, lake).where((F.col("feed") == feed.name) & (F.col("status") == COMMITTED))
    loads = loads.join(committed_batches(spark, lake, feed), BATCH_ID, "left_semi")
    return loads.join(replaced_files(spark, lake, feed), [BATCH_ID, "file_path"], "left_anti")


def visible(table: DataFrame, batches: DataFrame, replaced: DataFrame) -> DataFrame:
    """Rows of committed batches (partition-pruned semi-join on a small id list) without those of replaced files."""
    rows = table.join(F.broadcast(batches), BATCH_ID, "left_semi")
    return without_files(rows, replaced)


def without_files(table: DataFrame, replaced: DataFrame) -> DataFrame:
    gone = replaced.withColumnRenamed("file_path", SOURCE_FILE)
    return table.join(gone, [BATCH_ID, SOURCE_FILE], "left_anti").select(*table.columns)


def read_bronze(spark: SparkSession, lake: Lake, feed: FeedSpec) -> DataFrame:
    """Visible bronze rows of ``feed`` with every stored column (including batch and file)."""
    path = lake.bronze(feed)
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no bronze table for {feed.name} at {path}")
    return visible(spark.read.parquet(path), committed_batches(spark, lake, feed), replaced_files(spark, lake, feed))


def silver_partitions(spark: SparkSession, lake: Lake, feed: FeedSpec) -> list[int]:
    """Ids of the silver partitions of ``feed`` that readers see, one for each promotion."""
    return sorted(r[BATCH_ID] for r in promoted_batches(spark, lake, feed).where(F.col(BATCH_ID) < 0).collect())


def read_silver(spark: SparkSession, lake: Lake, feed: FeedSpec, partitions: list[int] | None = None) -> DataFrame:
    """Visible silver rows of ``feed``: silver columns in order, then batch and source file.

    ``partitions`` fixes what is read, whatever is promoted in the meantime.
    """
    path = lake.silver(feed)
    schema = struct(feed.silver_columns + [(SOURCE_FILE, "string"), (BATCH_ID, "bigint")])
    table = read_table(spark, path, schema)
    replaced = read_silver_commits(spark, lake).where((F.col("feed") == feed.name) & F.col("file_path").isNotNull())
    if partitions is not None:
        replaced = replaced.where(F.col("replaced_by").isin(partitions))
        return without_files(table.where(F.col(BATCH_ID).isin(partitions)), replaced.select(BATCH_ID, "file_path"))
    return visible(table, promoted_batches(spark, lake, feed), replaced.select(BATCH_ID, "file_path"))
