"""Erase users from every table of a lake, for good.

The users go on the lake's list first, so no load that runs meanwhile or later brings them back.  Then the
partitions of bronze and silver that hold any of their rows are rewritten without them, those of runs
that never ended too, and gold is refreshed.  Last, what is left of older gold tables is emptied.  An
erasure that stops on the way is finished by the next call, whatever users it names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.lineage import ingestion_time
from strata.plans.erased import ERASED_SCHEMA, USER, hash_user, leave_out, named_user, read_erased, users_among
from strata.plans.lake import BATCH_ID, Lake
from strata.plans.layers import (
    GOLD_COUNTS,
    GOLD_ORDER,
    GOLD_SPECS,
    gold_paths,
    refresh_gold,
    row_counts,
    silver_frame,
    update_gold_counts,
)
from strata.session import Clock, checkpoint_root, ensure_utc, utc_now
from strata.sinks.tables import append_entries, clear, replace_partitions, table_exists, table_folders
from strata.specs import FEEDS


def erase_rows(spark: SparkSession, path: str, users: DataFrame) -> bool:
    """Rewrite the partitions of one table that hold rows of ``users`` (hashes); whether there were any."""
    if not table_exists(spark, path):
        return False
    table = spark.read.parquet(path)
    checkpoint_root(spark)
    gone = users_among(table, users).checkpoint()
    table = table.withColumn(USER, named_user(table))
    per_user = table.groupBy(BATCH_ID, USER).agg(F.count(F.lit(1)).alias("rows"))
    found = per_user.join(gone.withColumn("_gone", F.lit(True)), USER, "left").groupBy(BATCH_ID).agg(
        F.coalesce(F.sum(F.when(F.col("_gone"), F.col("rows"))), F.lit(0)).alias("gone"), F.sum("rows").alias("rows")
    ).where("gone > 0").collect()  # one row for each load at most
    some = [r[BATCH_ID] for r in found if r["gone"] < r["rows"]]
    if some:
        left = leave_out(table.where(F.col(BATCH_ID).isin(some)), gone).drop(USER)
        replace_partitions(left, path, schema=None, partition_by=(BATCH_ID,))
    for r in found:
        if r["gone"] == r["rows"]:  # no row is left that would replace the partition
            clear(spark, f"{path}/{BATCH_ID}={r[BATCH_ID]}", table.drop(USER, BATCH_ID).schema)
    return bool(found)


def _empty_old_gold(spark: SparkSession, lake: Lake) -> None:
    for name in GOLD_ORDER:
        if "user_id" in GOLD_SPECS[name].schema.fieldNames():
            root, current = lake.gold(name), gold_paths(spark, lake, name)
            for path in {f"{root}/{folder}" for folder in table_folders(spark, root)} - set(current):
                clear(spark, path, GOLD_SPECS[name].schema)


def _open_requests(spark: SparkSession, lake: Lake) -> list[str]:
    requests = read_erased(spark, lake).groupBy("erasure").agg(F.bool_or(F.col("user_hash").isNull()).alias("done"))
    return [r["erasure"] for r in requests.where("not done").collect()]


def _counted_rows(spark: SparkSession, lake: Lake, users: DataFrame, clock: Clock) -> dict[str, DataFrame]:
    """What the rows of ``users`` contribute to the gold counts, which are brought up to date first."""
    update_gold_counts(spark, lake, clock=clock)
    checkpoint_root(spark)
    counts = {}
    for name, (feed, *_) in GOLD_COUNTS.items():
        rows = silver_frame(spark, lake, feed)
        gone = users_among(rows, users).select(F.col(USER).cast("bigint").alias("user_id"))
        counts[name] = row_counts(rows.join(gone, "user_id", "left_semi"), name).checkpoint()
    return counts


def erase_users(
    spark: SparkSession, lake: Lake, users: DataFrame, *, clock: Clock = utc_now, database: str | None = None,
    recount: bool = True,
) -> bool:
    """Erase the users named in the column ``user_id`` from all tables of ``lake``; null names nobody.

    All other rows keep their values, those without a user too.  Returns whether anything was erased: users who
    are gone already change nothing.  Without ``recount`` their rows are taken out of the stored gold counts, which
    are not counted anew; after an erasure that stopped on the way they are.  Readers that still scan a replaced file may have to start again.
    """
    ensure_utc(spark)
    wanted = users.where("user_id is not null").select(hash_user(F.col("user_id")).alias("user_hash")).distinct()
    unfinished = _open_requests(spark, lake)
    new = wanted.join(read_erased(spark, lake), "user_hash", "left_anti")
    if not new.isEmpty():
        request = new.withColumns({"erasure": F.lit(uuid.uuid4().hex), "recorded_at": ingestion_time(clock())})
        append_entries(request, lake.erased, schema=ERASED_SCHEMA)
    open_requests = _open_requests(spark, lake)
    gone = read_erased(spark, lake).where("user_hash is not null").select("user_hash").distinct()
    tables = [path for feed in FEEDS.values() for path in (lake.bronze(feed), lake.silver(feed))]
    update = open_requests and not unfinished and not recount
    removed = _counted_rows(spark, lake, gone, clock) if update else {}
    erased = [erase_rows(spark, path, gone) for path in tables]
    if not any(erased) and not open_requests:
        return False
    if update:
        update_gold_counts(spark, lake, clock=clock, removed=removed)
    refresh_gold(spark, lake, clock=clock, database=database, tables=[n for n in GOLD_ORDER if n not in removed])
    _empty_old_gold(spark, lake)
    if open_requests:
        done = spark.createDataFrame([(r, None, clock()) for r in open_requests], ERASED_SCHEMA)
        append_entries(done, lake.erased, schema=ERASED_SCHEMA)
    return any(erased)
