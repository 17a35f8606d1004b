"""The three layer jobs: landing to bronze, bronze to silver, silver to gold.

Each job reads the load clock once for its load time, so all rows of one layer run share a value.
"""

from __future__ import annotations

import datetime as _dt
import functools
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.lineage import content_hash, ingestion_time, stamp_bronze, stamp_gold, stamp_silver
from strata.operators import marts
from strata.operators.ranking import rank_groups_by_count
from strata.plans.erased import without_erased
from strata.plans.lake import (
    BATCH_ID,
    COMMITTED,
    GOLD_COMMIT_SCHEMA,
    REPLACED,
    SILVER_COMMIT_SCHEMA,
    SOURCE_FILE,
    STARTED,
    Lake,
    append_history,
    file_loads,
    history_entries,
    promoted_batches,
    read_bronze,
    read_silver,
    read_silver_commits,
    replaced_files,
    silver_partitions,
)
from strata.session import Clock, checkpoint_root, ensure_utc
from strata.sources import raw_json
from strata.sinks.tables import (
    TableSpec,
    append_entries,
    declare_table,
    enforce_schema,
    overwrite,
    point_table,
    publish_version,
    read_table,
    replace_partitions,
    replace_whole,
    stored_schema,
    stored_versions,
    version_path,
)
from strata.specs import (
    DEVICE,
    GOLD_DATE_EXPR,
    GOLD_DEVICE_COUNTS,
    GOLD_DEVICES,
    GOLD_OBT,
    GOLD_PARTNERSHIPS,
    LANDED_AT,
    LANDING_FILE,
    SUBSCRIPTION,
    FEEDS,
    FeedSpec,
)

GOLD_SPECS = {
    "obt": TableSpec("obt", GOLD_OBT, ("date",), (("date", GOLD_DATE_EXPR),)),
    "partnerships": TableSpec(
        "partnerships", GOLD_PARTNERSHIPS, ("date",), (("date", GOLD_DATE_EXPR),)
    ),
    "devices_count_by_users": TableSpec(
        "devices_count_by_users", GOLD_DEVICE_COUNTS, ("date",), (("date", GOLD_DATE_EXPR),)
    ),
    "devices": TableSpec("devices", GOLD_DEVICES, ("year", "month", "day")),
}
GOLD_ORDER = ("obt", "partnerships", "devices_count_by_users", "devices")

_SYSTEM_COLUMNS = (SOURCE_FILE, BATCH_ID)


def landing_records(landing: DataFrame, feed: FeedSpec | None = None) -> DataFrame:
    """Record columns of a landing frame: the feed's fixed list when ``feed`` is given, else every
    column except the landing file and arrival time (schema inferred from the files)."""
    if feed is not None:
        return landing.select(*feed.record_names)
    return landing.drop(LANDING_FILE, LANDED_AT)


def _data_schema(stored: T.StructType) -> T.StructType:
    return T.StructType([f for f in stored.fields if f.name not in _SYSTEM_COLUMNS])


def load_bronze(
    landing: DataFrame,
    lake: Lake,
    feed: FeedSpec,
    *,
    batch_id: int,
    clock: Clock,
    operator: str,
    typed: bool = True,
    record_history: bool = True,
    commit: bool = True,
    files: DataFrame | None = None,
    replaces: DataFrame | None = None,
) -> DataFrame:
    """Append one batch of landing rows to the bronze table of ``feed``.

    ``landing`` holds the record columns plus ``landing_file``.  Rows are stamped with the six
    lineage columns (``bronze_rows_written`` = rows in this batch, counted on the frame that is
    written), checked against the bronze schema fixed by the first write (an extra column or a
    changed type fails before anything is written), and written into partition ``batch_id`` with
    dynamic overwrite.  With ``record_history`` the run appends ``started`` entries before the
    write and ``committed`` entries with per-file row counts after it; readers see the batch only
    after the commit.  Without ``commit`` the load ends before it, as a crash there would.

    Rows of users who were erased from the lake are not loaded again.  ``files`` (``file_path``) names the
    files of the batch, so that those without any row are recorded too.  The commit takes back the files of earlier
    batches that ``replaces`` (``batch_id``, ``file_path``) lists.

    Returns the per-file row counts of the batch (``file_path``, ``rows``) and a hash of what arrived in the
    file (``content``), already computed.
    """
    spark = landing.sparkSession
    ensure_utc(spark)
    loaded_at = clock()
    wanted = without_erased(landing, lake)
    content = content_hash(landing, feed.record_names).alias("content")
    sums = [F.count(F.lit(1)).alias("rows")]
    if wanted is landing:
        sums.append(content)
    else:  # the rows of erased users belong to what arrived
        arrived = landing.groupBy(F.col(LANDING_FILE).alias("file_path")).agg(content)
        files = arrived if files is None else files.join(arrived, "file_path", "left")
    landing = wanted
    records = landing_records(landing, feed if typed else None)
    checkpoint_root(spark)
    counts_df = landing.groupBy(F.col(LANDING_FILE).alias("file_path")).agg(*sums)
    if files is not None:
        counts_df = files.join(counts_df, "file_path", "left").fillna(0, "rows")
    counts_df = counts_df.checkpoint()
    total = counts_df.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    carried = landing.select(*records.columns, F.col(LANDING_FILE).alias(SOURCE_FILE))
    out = stamp_bronze(
        carried, loaded_at=loaded_at, rows_written=total, operator=operator, schema=records.schema
    )
    out = out.select(*[c for c in out.columns if c != SOURCE_FILE], SOURCE_FILE)
    existing = stored_schema(spark, lake.bronze(feed))
    if existing is not None:
        fixed = T.StructType(
            _data_schema(existing).fields + [T.StructField(SOURCE_FILE, T.StringType(), True)]
        )
        out = enforce_schema(out, fixed, what=lake.bronze(feed))
    out = out.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
    if record_history:
        append_history(
            history_entries(
                counts_df.select("file_path"),
                batch_id=batch_id,
                feed=feed.name,
                status=STARTED,
                recorded_at=loaded_at,
            ),
            lake,
        )
    replace_partitions(out, lake.bronze(feed), schema=None, partition_by=(BATCH_ID,))
    if record_history and commit:
        done_at = clock()
        entries = history_entries(
            counts_df, batch_id=batch_id, feed=feed.name, status=COMMITTED, recorded_at=done_at, rows_col="rows"
        )
        if replaces is not None:
            gone = history_entries(replaces, batch_id=F.col(BATCH_ID), feed=feed.name, status=REPLACED, recorded_at=done_at)
            entries = entries.unionByName(gone, allowMissingColumns=True)
        append_history(entries, lake)
    return counts_df


def load_raw_lines(
    lines: DataFrame,
    lake: Lake,
    feed: FeedSpec,
    *,
    batch_id: int,
    clock: Clock,
    operator: str,
) -> DataFrame:
    """Append raw JSON lines (``file_path``, ``line``) of one feed to its bronze table.

    The batch schema is inferred from the lines (malformed lines kept in ``_corrupt_record``).
    Once bronze exists, fields that are null in every object of this batch take bronze's types, so
    inference drift on empty fields does not reject the batch; new fields or changed types still
    do.  Returns the per-file row counts, as :func:`load_bronze` does.
    """
    existing = stored_schema(lines.sparkSession, lake.bronze(feed))
    fit_to = _data_schema(existing) if existing is not None else None
    schema = raw_json.inferred_schema(raw_json.json_objects(lines), feed, fit_to)
    parsed = raw_json.parse_objects(raw_json.json_lines(lines), schema, keep=["file_path"])
    landing = parsed.withColumnRenamed("file_path", LANDING_FILE)
    return load_bronze(
        landing, lake, feed, batch_id=batch_id, clock=clock, operator=operator, typed=False
    )


def promote_silver(
    spark: SparkSession,
    lake: Lake,
    feed: FeedSpec,
    *,
    batch_id: int,
    clock: Clock,
    source_batches: DataFrame | None = None,
    replace: bool = False,
) -> None:
    """Append bronze rows of ``feed`` to silver and commit them; with ``replace`` they take the place of all others.

    ``source_batches`` (a frame of ``batch_id``) selects the bronze batches to promote; without it
    all visible bronze is promoted, as full mode does.  The projection fails before
    writing when a listed column is missing from bronze.  Every attempt writes a silver partition of
    its own, with a negative id that no bronze batch has.  The commit names that partition and the
    bronze batches it covers, so what a crashed attempt left behind never becomes visible.  Files that replace
    earlier loads in bronze replace their rows in silver with the same commit.
    """
    ensure_utc(spark)
    loaded_at = clock()
    bronze = read_bronze(spark, lake, feed)
    covered = {batch_id}
    if source_batches is not None:
        # A handful of ids per run; as literals they prune the partitions that are read.
        covered |= {int(r[BATCH_ID]) for r in source_batches.select(BATCH_ID).distinct().collect()}
        bronze = bronze.where(F.col(BATCH_ID).isin(sorted(covered)))
    partition = -(uuid.uuid4().int >> 65) - 1
    projected = marts.silver_projection(bronze, feed)
    carried = bronze.select(*projected.columns, SOURCE_FILE)
    silver = stamp_silver(carried, loaded_at=loaded_at)
    silver = silver.select(*projected.columns, "silver_ingestion_time", SOURCE_FILE).withColumn(
        BATCH_ID, F.lit(partition).cast("bigint")
    )
    replace_partitions(silver, lake.silver(feed), schema=None, partition_by=(BATCH_ID,))
    done_at = clock()
    commits = [(b, feed.name, done_at, False, None, None) for b in sorted(covered | {partition})]
    if replace:  # silver partitions have negative ids
        old = promoted_batches(spark, lake, feed).where(F.col(BATCH_ID) < 0).collect()
        commits += [(r[BATCH_ID], feed.name, done_at, True, None, None) for r in old]
    entries = spark.createDataFrame(commits, SILVER_COMMIT_SCHEMA)
    if source_batches is not None and not replace:
        renewed = file_loads(spark, lake, feed).where(F.col(BATCH_ID).isin(sorted(covered)))
        renewed = renewed.join(replaced_files(spark, lake, feed).select("file_path"), "file_path", "left_semi")
        if not renewed.isEmpty():
            held = read_silver(spark, lake, feed).select(BATCH_ID, F.col(SOURCE_FILE).alias("file_path"))
            gone = held.join(renewed, "file_path", "left_semi").distinct().withColumns({
                "feed": F.lit(feed.name), "recorded_at": ingestion_time(done_at), "retracted": F.lit(True), "replaced_by": F.lit(partition)
            })
            entries = entries.unionByName(gone)
    append_entries(entries, lake.silver_commits, schema=SILVER_COMMIT_SCHEMA)


def silver_frame(spark: SparkSession, lake: Lake, feed: FeedSpec, partitions: list[int] | None = None) -> DataFrame:
    """Visible silver rows of ``feed`` with only the declared silver columns."""
    return read_silver(spark, lake, feed, partitions).select(*[n for n, _ in feed.silver_columns])


def gold_frames(devices: DataFrame, subscriptions: DataFrame) -> dict[str, DataFrame]:
    """The four gold results from silver frames, before the gold load time is stamped."""
    return {
        "obt": marts.obt(devices, subscriptions),
        "partnerships": marts.partnerships(subscriptions),
        "devices_count_by_users": marts.device_count_ranking(devices),
        # Rows of one event day go to few files; rebalancing splits very large days.
        "devices": marts.gold_devices(devices).hint("rebalance", *GOLD_SPECS["devices"].partition_by),
    }


def declare_gold(spark: SparkSession, lake: Lake, database: str, tables=GOLD_ORDER) -> None:
    """Declare the gold tables in the catalog, typed and partitioned, at their lake paths."""
    for name in tables:
        declare_table(spark, f"{database}.{name}", GOLD_SPECS[name], lake.gold(name))


def refresh_gold(
    spark: SparkSession,
    lake: Lake,
    *,
    clock: Clock,
    tables=GOLD_ORDER,
    database: str | None = None,
    check_totals: bool = False,
) -> dict[str, str]:
    """Recompute the gold tables from all visible silver and replace them entirely.

    The three load-date tables get ``date`` generated from the gold load time; ``devices`` is laid
    out by event year, month and day (null dates land in Spark's default partition).  Every table
    is replaced as a whole, so earlier load dates disappear.  Readers get the new tables once all are
    written.  With ``database`` the tables are declared in the catalog first and show the new content
    after the write.  With ``check_totals`` a refresh whose totals differ from silver's raises
    :class:`TotalsDiffer` and leaves the previous tables.

    Returns the path of each written table.
    """
    ensure_utc(spark)
    if database is not None:
        declare_gold(spark, lake, database, tables)
    covered = {feed.name: silver_partitions(spark, lake, feed) for feed in (DEVICE, SUBSCRIPTION)}
    devices, subscriptions = (silver_frame(spark, lake, FEEDS[name], ids) for name, ids in covered.items())
    frames = gold_frames(devices, subscriptions)
    expected = control_totals(devices, subscriptions) if check_totals else None
    written = replace_gold_tables({n: frames[n] for n in tables}, lake, clock=clock, expected=expected, database=database)
    if not written.published:
        raise TotalsDiffer(f"written {written.totals}, silver has {expected}")
    commit_gold(spark, lake, list(written.paths), covered, clock())
    return written.paths


class TotalsDiffer(ValueError):
    """The rows of a gold refresh don't add up to what silver holds."""


@dataclass
class GoldWrite:
    """The paths of newly written gold tables, their totals (if compared), and whether readers see them."""

    paths: dict[str, str]
    totals: dict[str, int]
    published: bool


#: What is added up over the rows of each gold table while they are written.
GOLD_TOTALS = {
    "obt": "count(1)",
    "partnerships": "coalesce(sum(purchases_per_user_id), 0)",
    "devices_count_by_users": "coalesce(sum(device_count), 0)",
    "devices": "count(1)",
}


def control_totals(devices: DataFrame, subscriptions: DataFrame) -> dict[str, int]:
    """The totals that gold must have, from silver alone; pairs are not formed but counted."""
    d, s = (side.groupBy("user_id").agg(F.count(F.lit(1)).alias(n)) for side, n in ((devices, "n"), (subscriptions, "m")))
    pairs = d.join(s, "user_id").agg(F.sum(F.col("n").cast("decimal(19,0)") * F.col("m"))).first()[0]
    n_devices = devices.count()
    return {
        "obt": int(pairs or 0), "partnerships": subscriptions.count(), "devices_count_by_users": n_devices, "devices": n_devices
    }


def replace_gold_tables(
    frames: dict[str, DataFrame], lake: Lake, *, clock: Clock, expected: dict[str, int] | None = None, database: str | None = None
) -> GoldWrite:
    """Write new versions of gold tables and publish them together.

    With ``expected`` the totals over the rows really written are compared first.  If any differs, readers
    keep the previous version of every table.
    """
    versions, seen = {}, {}
    for name, df in frames.items():
        spec = GOLD_SPECS[name]
        df = stamp_gold(df, loaded_at=clock())
        if expected is not None:
            seen[name] = Observation(name)
            df = df.observe(seen[name], F.expr(GOLD_TOTALS[name]).alias("total"))
        versions[name] = replace_whole(
            df, lake.gold(name), publish=False, schema=spec.schema, partition_by=spec.partition_by, generated=spec.generated_map
        )
    totals = {name: int(o.get["total"]) for name, o in seen.items()}
    paths = {name: version_path(lake.gold(name), version) for name, version in versions.items()}
    if any(total != expected[name] for name, total in totals.items()):
        return GoldWrite(paths, totals, False)
    for name, version in versions.items():
        spark = frames[name].sparkSession
        publish_version(spark, lake.gold(name), version)
        if database is not None:
            declare_gold(spark, lake, database, (name,))
            point_table(spark, f"{database}.{name}", paths[name])
    return GoldWrite(paths, totals, True)


def commit_gold(
    spark: SparkSession, lake: Lake, tables: list[str], covered: dict[str, list[int]], recorded_at: _dt.datetime, part: str | None = None
) -> None:
    """Record which silver partitions the last version of gold tables, or the ``part`` added to one, covers."""
    last = {name: max(stored_versions(spark, lake.gold(name))) for name in tables}
    entries = [(name, v, part, feed, i, recorded_at) for name, v in last.items() for feed, ids in covered.items() for i in ids]
    append_entries(spark.createDataFrame(entries, GOLD_COMMIT_SCHEMA), lake.gold_commits, schema=GOLD_COMMIT_SCHEMA)


def uncovered(spark: SparkSession, lake: Lake, name: str) -> tuple[dict[str, list[int]], dict[str, list[int]]] | None:
    """Silver partitions, by feed, that the last version of a gold table covers, and those that it lacks.

    None if that version can't be brought up to date: there is none, it is unknown what it covers, or
    partitions that it covers, or files in them, were taken back.
    """
    version = max(stored_versions(spark, lake.gold(name)), default=0)
    known = read_table(spark, lake.gold_commits, GOLD_COMMIT_SCHEMA).where((F.col("gold_table") == name) & (F.col("version") == version))
    covered = {(r["feed"], r[BATCH_ID]) for r in known.select("feed", BATCH_ID).distinct().collect()}
    stored = {(feed, i) for feed in FEEDS for i in silver_partitions(spark, lake, FEEDS[feed])}
    replacing = read_silver_commits(spark, lake).where("replaced_by is not null").select("feed", "replaced_by").distinct()
    if not version or not covered or covered - stored or {tuple(r) for r in replacing.collect()} & (stored - covered):
        return None
    return tuple({feed: [i for f, i in chosen if f == feed] for feed in FEEDS} for chosen in (covered, stored - covered))


def extend_obt(spark: SparkSession, lake: Lake, *, clock: Clock) -> str | None:
    """Add to the big table the pairs that newly promoted rows bring; earlier rows stay as they are.

    New devices are paired with all subscriptions, and old devices with new subscriptions, so old rows never
    meet again.  The pairs become visible when they are complete.  Returns the path where they are stored,
    or None if silver has nothing new.  A table that can't be extended, as there is none yet or as silver
    partitions it covers were taken back, is built anew.
    """
    ensure_utc(spark)
    known = uncovered(spark, lake, "obt")
    if known is None:
        return refresh_gold(spark, lake, clock=clock, tables=("obt",))["obt"]
    old, new = known
    if not any(new.values()):
        return None

    def silver(feed: FeedSpec, *chosen: dict[str, list[int]]) -> DataFrame:
        return silver_frame(spark, lake, feed, [i for ids in chosen for i in ids[feed.name]])

    pairs = marts.obt(silver(DEVICE, new), silver(SUBSCRIPTION, old, new))
    if new[SUBSCRIPTION.name]:
        pairs = pairs.unionByName(marts.obt(silver(DEVICE, old), silver(SUBSCRIPTION, new)))
    part, spec = uuid.uuid4().hex, GOLD_SPECS["obt"]
    path = added_path(lake, part)
    overwrite(
        stamp_gold(pairs, loaded_at=clock()), path, schema=spec.schema, partition_by=spec.partition_by, generated=spec.generated_map
    )
    commit_gold(spark, lake, ["obt"], new, clock(), part)
    return path


#: Gold tables that count rows: their feed, what they count by, and the column with the count.
GOLD_COUNTS = {
    "partnerships": (SUBSCRIPTION, "payment_method", "purchases_per_user_id"),
    "devices_count_by_users": (DEVICE, "user_id", "device_count"),
}


def row_counts(rows: DataFrame, name: str) -> DataFrame:
    """How much ``rows`` contribute to the counts of a gold table."""
    _, key, count = GOLD_COUNTS[name]
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias(count))


def update_gold_counts(
    spark: SparkSession, lake: Lake, *, clock: Clock, removed: dict[str, DataFrame] | None = None
) -> list[str]:
    """Add newly promoted rows to the stored gold counts, and take ``removed`` ones out; history is not recounted.

    ``removed`` holds, by table, :func:`row_counts` of rows that were counted and are no longer in silver.  Groups
    without rows disappear, and users are ranked anew from the changed counts.  A table that can't be
    brought up to date is counted anew.  Returns the names of the tables that changed.
    """
    ensure_utc(spark)
    changed = []
    for name, (feed, key, count) in GOLD_COUNTS.items():
        known = uncovered(spark, lake, name)
        if known is None:
            refresh_gold(spark, lake, clock=clock, tables=(name,))
            changed.append(name)
            continue
        old, new = known
        changes = [row_counts(silver_frame(spark, lake, feed, new[feed.name]), name)] if new[feed.name] else []
        if removed and name in removed:
            changes.append(removed[name].select(key, (-F.col(count)).alias(count)))
        if not changes:
            continue
        stored = read_gold(spark, lake, name).select(key, count)
        totals = functools.reduce(DataFrame.unionByName, changes, stored).groupBy(key).agg(F.sum(count).alias(count))
        totals = totals.where(F.col(count) > 0)
        if "rank" in GOLD_SPECS[name].schema.fieldNames():
            totals = rank_groups_by_count(totals, count, "rank")
        replace_gold_tables({name: totals}, lake, clock=clock)
        commit_gold(spark, lake, [name], {f: old[f] + new[f] for f in FEEDS}, clock())
        changed.append(name)
    return changed


def added_path(lake: Lake, part: str) -> str:
    return f"{lake.gold('obt')}/added={part}"


def replace_gold(
    df: DataFrame, lake: Lake, name: str, *, loaded_at: _dt.datetime, database: str | None = None
) -> str:
    """Replace one gold table by ``df``; if that fails, readers keep the table they had.

    Returns the path of the new version.
    """
    return replace_gold_tables({name: df}, lake, clock=lambda: loaded_at, database=database).paths[name]


def read_gold(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """The last complete version of a gold table, with its declared column order; empty before the first.

    The big table comes with the pairs that were added to this version since.
    """
    paths, schema = gold_paths(spark, lake, name), GOLD_SPECS[name].schema
    return functools.reduce(DataFrame.unionByName, [read_table(spark, p, schema) for p in paths])


def gold_paths(spark: SparkSession, lake: Lake, name: str) -> list[str]:
    """Where the rows of a gold table lie that readers see."""
    version = max(stored_versions(spark, lake.gold(name)), default=0)
    paths = [version_path(lake.gold(name), version)]
    if name == "obt":
        added = read_table(spark, lake.gold_commits, GOLD_COMMIT_SCHEMA).where(
            (F.col("gold_table") == name) & (F.col("version") == version) & F.col("part").isNotNull()
        )
        paths += [added_path(lake, r["part"]) for r in added.select("part").distinct().collect()]
    return paths
