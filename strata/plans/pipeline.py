"""Whole bronze-silver-gold runs in full and incremental mode.

Full mode reloads everything on every run: each run appends all of landing to bronze, then all of
bronze to silver, then rebuilds gold from all of silver, so reruns on unchanged landing grow bronze
linearly and silver quadratically.  Incremental mode (the default) loads only landing files without
a committed history entry, promotes only bronze batches not yet in silver, and records the files it
took; rerunning it on unchanged landing changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.lake import (
    COMMITTED,
    Lake,
    committed_batches,
    new_batch_id,
    promoted_batches,
    read_history,
)
from strata.plans.layers import (
    GOLD_ORDER,
    extend_obt,
    load_bronze,
    promote_silver,
    refresh_gold,
    update_gold_counts,
)
from strata.session import Clock, ensure_utc, utc_now
from strata.sinks.tables import stored_versions, table_exists
from strata.sources import raw_json
from strata.sources.landing import list_landing_files, read_raw_lines
from strata.specs import FEEDS, LANDED_AT, LANDING_FILE, FeedSpec

FULL = "full"
INCREMENTAL = "incremental"


@dataclass
class RunReport:
    """What one run did: its batch id and the files (with row counts) it loaded per feed."""

    batch_id: int | None
    loaded: dict[str, DataFrame] = field(default_factory=dict)
    gold_refreshed: bool = False


def landing_files(landing: DataFrame) -> DataFrame:
    """Distinct landing files of a landing frame with their arrival time."""
    cols = [F.col(LANDING_FILE).alias("file_path")]
    if LANDED_AT in landing.columns:
        cols.append(F.col(LANDED_AT))
    return landing.select(*cols).distinct()


def unloaded_files(spark: SparkSession, lake: Lake, feed: FeedSpec, files: DataFrame) -> DataFrame:
    """Files without a committed history entry for ``feed`` (a started entry is not enough)."""
    if not table_exists(spark, lake.history):
        return files
    committed = (
        read_history(spark, lake)
        .where((F.col("feed") == feed.name) & (F.col("status") == COMMITTED))
        .select("file_path")
        .distinct()
    )
    return files.join(committed, "file_path", "left_anti")


def rows_of_files(landing: DataFrame, files: DataFrame) -> DataFrame:
    """Landing rows of the given files (``file_path``).

    The list of files goes to every task, as it is tiny next to their rows; Spark can't tell that from the
    landing frame it is taken from, and would shuffle all of landing.
    """
    names = F.broadcast(files.select(F.col("file_path").alias(LANDING_FILE)))
    return landing.join(names, LANDING_FILE, "left_semi")


def run_full(
    spark: SparkSession,
    lake: Lake,
    landings: dict[str, DataFrame],
    *,
    clock: Clock = utc_now,
    operator: str | None = None,
    database: str | None = None,
    gold_tables=GOLD_ORDER,
) -> RunReport:
    """One full-mode run on everything in landing (no draining, no deduplication).

    ``gold_tables`` limits the gold refresh to some tables (all four by default).
    """
    ensure_utc(spark)
    operator = operator or spark.sparkContext.sparkUser()
    batch = new_batch_id()
    report = RunReport(batch)
    feeds = [FEEDS[name] for name in landings]
    for feed in feeds:
        report.loaded[feed.name] = load_bronze(
            landings[feed.name], lake, feed, batch_id=batch, clock=clock, operator=operator
        )
    for feed in feeds:
        promote_silver(spark, lake, feed, batch_id=batch, clock=clock)
    if gold_tables:
        refresh_gold(spark, lake, clock=clock, tables=gold_tables, database=database)
        report.gold_refreshed = True
    return report


def run_incremental(
    spark: SparkSession,
    lake: Lake,
    landings: dict[str, DataFrame],
    *,
    clock: Clock = utc_now,
    operator: str | None = None,
    database: str | None = None,
    stop_after_bronze: bool = False,
    extend: bool = False,
) -> RunReport:
    """Load only new landing files through bronze and silver, record them, refresh gold.

    New files are those without a committed history entry; all of them go into one new batch id,
    shared by the feeds.  Bronze batches that are committed but not yet promoted (a run that
    stopped between the layers) are promoted too.  When nothing is new and silver is complete the
    run writes nothing at all, so it is safe to schedule repeatedly.

    With ``extend`` the big table only gets the pairs that the new files bring, and their rows are added to
    the gold counts, instead of building these tables anew; a catalog ``database`` shows whole versions only, so it can't be combined with it.

    ``stop_after_bronze`` ends the run right after the bronze rows are written and before their
    history is committed, as a crash at that point would.
    """
    if extend and database is not None:
        raise ValueError("a catalog table can't show a big table that is extended")
    ensure_utc(spark)
    operator = operator or spark.sparkContext.sparkUser()
    batch = new_batch_id()
    report = RunReport(None)
    changed = False
    for name, landing in landings.items():
        feed = FEEDS[name]
        new = unloaded_files(spark, lake, feed, landing_files(landing).select("file_path"))
        new_rows = rows_of_files(landing, new)
        if new_rows.isEmpty():
            continue
        report.batch_id = batch
        if stop_after_bronze:
            load_bronze(
                new_rows, lake, feed, batch_id=batch, clock=clock, operator=operator,
                commit=False,
            )
            continue
        report.loaded[name] = load_bronze(
            new_rows, lake, feed, batch_id=batch, clock=clock, operator=operator
        )
        changed = True
    if stop_after_bronze:
        return report
    report.gold_refreshed = promote_pending(spark, lake, list(landings), changed, clock=clock, database=database, extend=extend)
    return report


def run_raw(
    spark: SparkSession,
    lake: Lake,
    folders: dict[str, str],
    *,
    clock: Clock = utc_now,
    operator: str | None = None,
    database: str | None = None,
) -> RunReport:
    """Load the raw JSON-lines files that arrived since the last run, from landing to gold.

    ``folders`` holds the landing folder of each feed.  A listing is compared with the history, and only files
    without a committed entry are opened; the driver holds their paths, as it must to plan the scan.  Bronze
    has the declared columns and, so that nothing of a file is lost, its undeclared fields and the text of
    malformed lines (see :func:`strata.sources.raw_json.parse_declared`).  Without new files nothing is written.
    """
    ensure_utc(spark)
    operator = operator or spark.sparkContext.sparkUser()
    batch, report = new_batch_id(), RunReport(None)
    for name, folder in folders.items():
        feed = FEEDS[name]
        new = unloaded_files(spark, lake, feed, list_landing_files(spark, folder)).collect()
        if not new:
            continue
        lines = raw_json.json_lines(read_raw_lines(spark, [r["path"] for r in new]))
        rows = raw_json.parse_declared(lines, feed, keep=["file_path"]).withColumnRenamed("file_path", LANDING_FILE)
        report.batch_id = batch
        report.loaded[name] = load_bronze(
            rows, lake, feed, batch_id=batch, clock=clock, operator=operator, typed=False,
            files=spark.createDataFrame([(r["file_path"],) for r in new], "file_path string"),
        )
    changed = report.batch_id is not None
    report.gold_refreshed = promote_pending(spark, lake, list(folders), changed, clock=clock, database=database)
    return report


def promote_pending(
    spark: SparkSession, lake: Lake, feeds: list[str], changed: bool, *, clock: Clock, database: str | None = None,
    extend: bool = False,
) -> bool:
    """Promote every committed bronze batch that silver lacks; refresh gold if silver or bronze ``changed``.

    With ``extend`` the big table and the counts are only added to.  Returns whether gold was refreshed.
    """
    for name in feeds:
        feed = FEEDS[name]
        if not table_exists(spark, lake.bronze(feed)):
            continue
        # Committed bronze batches not yet promoted: both sides are small history tables, and the
        # result is a handful of ids (one per unpromoted run).
        pending = [
            int(r["batch_id"])
            for r in committed_batches(spark, lake, feed)
            .join(promoted_batches(spark, lake, feed), "batch_id", "left_anti")
            .collect()
        ]
        if not pending:
            continue
        ids = spark.createDataFrame([(b,) for b in pending], "batch_id bigint")
        promote_silver(spark, lake, feed, batch_id=max(pending), clock=clock, source_batches=ids)
        changed = True
    gold_missing = not all(stored_versions(spark, lake.gold(n)) for n in GOLD_ORDER)
    if changed or gold_missing:
        refresh_gold(spark, lake, clock=clock, tables=("devices",) if extend else GOLD_ORDER, database=database)
        if extend:
            extend_obt(spark, lake, clock=clock)
            update_gold_counts(spark, lake, clock=clock)
    return changed or gold_missing


def run_pipeline(
    spark: SparkSession,
    lake: Lake,
    landings: dict[str, DataFrame],
    *,
    mode: str = INCREMENTAL,
    clock: Clock = utc_now,
    operator: str | None = None,
    database: str | None = None,
) -> RunReport:
    """Run all three layers in ``mode`` ('incremental' by default, or 'full')."""
    if mode == FULL:
        return run_full(spark, lake, landings, clock=clock, operator=operator, database=database)
    if mode == INCREMENTAL:
        return run_incremental(
            spark, lake, landings, clock=clock, operator=operator, database=database
        )
    raise ValueError(f"unknown mode {mode!r}")
