"""Structured Streaming loads and running aggregates over a landing folder of JSON-lines files.

Files are picked up in modification-time order (their arrival).  A micro-batch takes about a gigabyte
of them, however many that are, or ``files_per_trigger`` files: every micro-batch has a fixed cost (state
commits, log entries, a write), which adds up when thousands of small files are taken a few at a time.
Each streaming query keeps its progress in a checkpoint folder, so a stopped query resumes where it
left off.  Sinks that stamp per-batch values (row counts, load times) use ``foreachBatch`` and write
each micro-batch into its own ``batch_id`` partition with dynamic overwrite: a micro-batch replayed
after a failure rewrites the same partition, so every row lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.dates import epoch_ms_to_date
from strata.functions.lineage import stamp_bronze, stamp_silver
from strata.operators.marts import OBT_COLUMNS, OBT_DEVICE_COLUMNS, OBT_SUBSCRIPTION_COLUMNS, obt, silver_projection
from strata.session import Clock, ensure_utc, utc_now
from strata.sinks.tables import read_table, replace_partitions
from strata.specs import BRONZE_LINEAGE, LANDED_AT, LANDING_FILE, FeedSpec, struct

BATCH_ID = "batch_id"
TWO_DAYS_MS = 2 * 86_400_000
#: How much a micro-batch reads unless its number of files is fixed.
BYTES_PER_TRIGGER = 1 << 30
#: The same for the big table, whose micro-batches read all earlier rows again.
BYTES_PER_JOIN = 8 << 30
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) instead of the JVM heap.

    Dedup state grows with every distinct record; on the heap that eventually
    fails a large job.  The provider is recorded in each query's checkpoint, so a restarted query
    keeps using the provider it started with.  An explicit choice in the session is respected.
    """
    if spark.conf.get(_STATE_PROVIDER, None) in (None, ""):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def list_in_few_tasks(spark: SparkSession) -> None:
    """List landing files in a few tasks for every core, not in one for each file.

    A file stream lists its files several times for every micro-batch.  With thousands of them the tasks
    take longer to start than the files to list.  An explicit choice in the session is respected.
    """
    if int(spark.conf.get(_LISTING_TASKS)) == 10_000:  # Spark's default
        spark.conf.set(_LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    feed: FeedSpec,
    *,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of a feed's landing files: record columns, ``landing_file`` and ``landed_at``.

    ``landed_at`` is the file's modification time (its arrival).  ``landing_file`` is a
    ``landing_file=<name>`` directory level when the landing folder is laid out that way, else the
    file path.  Without ``files_per_trigger`` micro-batches are cut by size.
    """
    ensure_utc(spark)
    list_in_few_tasks(spark)
    layout_has_name = _has_file_level(spark, landing_dir)
    schema = feed.record_schema
    if layout_has_name:
        schema = T.StructType(schema.fields + [T.StructField(LANDING_FILE, T.StringType(), True)])
    reader = (
        spark.readStream.format("json")
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger or BYTES_PER_TRIGGER)
    df = reader.load(landing_dir)
    name = F.col(LANDING_FILE) if layout_has_name else F.col("_metadata.file_path")
    return df.select(
        *feed.record_names,
        name.alias(LANDING_FILE),
        F.col("_metadata.file_modification_time").alias(LANDED_AT),
    )


def _has_file_level(spark: SparkSession, landing_dir: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(landing_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(
        st.getPath().getName().startswith(f"{LANDING_FILE}=") for st in fs.listStatus(p)
    )


def _run(writer, available_now: bool = True) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_writer(
    target: str, build: Callable[[DataFrame, int], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: build the batch's rows and replace partition ``batch_id`` with them."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = build(batch, batch_id).withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        replace_partitions(out, target, schema=None, partition_by=(BATCH_ID,))

    return write


def bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint: str,
    feed: FeedSpec,
    *,
    operator: str | None = None,
    clock: Clock = utc_now,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuously append landing files to bronze with the six lineage columns.

    ``bronze_rows_written`` is the size of the micro-batch that wrote the row.  The landing file of
    each row is kept as a column so loads can be audited per file.
    """
    operator = operator or spark.sparkContext.sparkUser()
    records = feed.record_schema

    def build(batch: DataFrame, _: int) -> DataFrame:
        rows = batch.count()  # reads the files once more, which is less work than to cache their rows
        stamped = stamp_bronze(
            batch.select(*feed.record_names, LANDING_FILE),
            loaded_at=clock(),
            rows_written=rows,
            operator=operator,
            schema=records,
        )
        return stamped.select(*feed.record_names, *[n for n, _ in BRONZE_LINEAGE], LANDING_FILE)

    stream = landing_stream(spark, landing_dir, feed, files_per_trigger=files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(_batch_writer(bronze_path, build))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def bronze_columns(feed: FeedSpec) -> list[str]:
    return feed.record_names + [n for n, _ in BRONZE_LINEAGE]


def read_stream_table(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Current content of a table written by micro-batches (all batch partitions)."""
    schema = struct(columns + [(BATCH_ID, "bigint")])
    return read_table(spark, path, schema)


def silver_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    feed: FeedSpec,
    *,
    clock: Clock = utc_now,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuously promote new bronze files to silver: fixed columns plus a silver load time.

    Silver has the same batches as bronze.  New files tell which bronze batches to promote, and those
    are read whole and replace their silver partitions, so a batch that bronze wrote again after a
    failure is in silver once.  The stream itself carries nothing but the batch ids of the new rows.
    """
    schema = struct(feed.record + BRONZE_LINEAGE + [(LANDING_FILE, "string"), (BATCH_ID, "bigint")])
    reader = spark.readStream.format("parquet").schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    bronze = reader.load(bronze_path).select(BATCH_ID)

    def promote(batch: DataFrame, _: int) -> None:
        touched = [r[BATCH_ID] for r in batch.distinct().collect()]
        if not touched:
            return
        stored = batch.sparkSession.read.schema(schema).parquet(bronze_path)
        stored = stored.where(F.col(BATCH_ID).isin(touched))
        projected = silver_projection(stored, feed)
        stamped = stamp_silver(stored.select(*projected.columns, LANDING_FILE, BATCH_ID), loaded_at=clock())
        out = stamped.select(*projected.columns, "silver_ingestion_time", LANDING_FILE, BATCH_ID)
        replace_partitions(out, silver_path, schema=None, partition_by=(BATCH_ID,))

    writer = (
        bronze.writeStream.foreachBatch(promote)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def running_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    changes_path: str,
    checkpoint: str,
    feed: FeedSpec,
    key: str,
    count_col: str,
    *,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Rows per ``key`` kept in the state store across micro-batches.

    Update mode emits only the keys a micro-batch changed; each batch's changes go to their own
    partition, so the current count of a key is its value in the latest batch that touched it.
    """
    use_disk_backed_state(spark)
    stream = landing_stream(spark, landing_dir, feed, files_per_trigger=files_per_trigger)
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(changes_path, lambda b, _: b))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def _snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    return sorted(
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(base)
        if st.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )


def current_counts(spark: SparkSession, changes_path: str, key: str, key_type: str,
                   count_col: str, snapshot_root: str | None = None) -> DataFrame:
    """Latest value of every key from a running-count change table.

    With ``snapshot_root``, the latest compacted snapshot is read together with only the change
    partitions written after it (pruned on ``batch_id``), so readers do not rescan old batches.
    """
    changes = read_stream_table(spark, changes_path, [(key, key_type), (count_col, "bigint")])
    versions = _snapshot_versions(spark, snapshot_root) if snapshot_root else []
    if versions:
        snap = read_stream_table(
            spark, f"{snapshot_root}/version={versions[-1]}", [(key, key_type), (count_col, "bigint")]
        )
        upto = snap.agg(F.max(BATCH_ID)).first()[0]
        if upto is not None:
            changes = snap.unionByName(changes.where(F.col(BATCH_ID) > upto))
    return changes.groupBy(key).agg(F.max_by(count_col, BATCH_ID).alias(count_col))


def compact_counts(spark: SparkSession, changes_path: str, snapshot_root: str, key: str,
                   key_type: str, count_col: str) -> int:
    """Write the latest value per key as a new snapshot version; returns the version.

    Each row keeps the batch that last changed it, so later reads combine the snapshot with newer
    change partitions only.  Earlier snapshots stay in place.
    """
    versions = _snapshot_versions(spark, snapshot_root)
    changes = read_stream_table(spark, changes_path, [(key, key_type), (count_col, "bigint")])
    if versions:
        snap = read_stream_table(
            spark, f"{snapshot_root}/version={versions[-1]}", [(key, key_type), (count_col, "bigint")]
        )
        upto = snap.agg(F.max(BATCH_ID)).first()[0]
        if upto is not None:
            changes = snap.unionByName(changes.where(F.col(BATCH_ID) > upto))
    latest = changes.groupBy(key).agg(
        F.max_by(count_col, BATCH_ID).alias(count_col), F.max(BATCH_ID).alias(BATCH_ID)
    )
    version = (versions[-1] + 1) if versions else 1
    latest.write.mode("overwrite").parquet(f"{snapshot_root}/version={version}")
    return version


def obt_stream(
    spark: SparkSession,
    device_dir: str,
    subscription_dir: str,
    device_feed: FeedSpec,
    subscription_feed: FeedSpec,
    out_path: str,
    checkpoint: str,
    *,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Inner join of device and subscription files on ``user_id`` as they arrive.

    Both sides stay in state, so a pair is emitted once whichever side arrives first.  The state is a
    table in the checkpoint folder, with a partition for every micro-batch.  New devices are paired with all
    subscriptions so far, and earlier devices with new subscriptions; the pairs of heavy users are made in many
    tasks.  A replayed micro-batch replaces its own rows and pairs.
    """
    sides = {
        "device": (device_dir, device_feed, [*OBT_DEVICE_COLUMNS, "dt_current_timestamp"]),
        "subscription": (subscription_dir, subscription_feed, ["user_id", *OBT_SUBSCRIPTION_COLUMNS, "dt_current_timestamp"]),
    }
    streams = [
        landing_stream(spark, folder, feed, files_per_trigger=files_per_trigger, bytes_per_trigger=BYTES_PER_JOIN)
        .where(F.col("user_id").isNotNull()).select(F.struct(*columns).alias(name))
        for name, (folder, feed, columns) in sides.items()
    ]

    rows_path = f"{checkpoint}/rows"

    def join(batch: DataFrame, batch_id: int) -> None:
        batch_of_row = F.lit(batch_id).cast("bigint")
        replace_partitions(batch.withColumn(BATCH_ID, batch_of_row), rows_path, schema=None, partition_by=(BATCH_ID,))
        kept = read_table(spark, rows_path, T.StructType([*batch.schema.fields, T.StructField(BATCH_ID, T.LongType())]))
        new, earlier = (
            {name: kept.where(chosen & F.col(name).isNotNull()).select(f"{name}.*") for name in sides}
            for chosen in (F.col(BATCH_ID) == batch_id, F.col(BATCH_ID) < batch_id)
        )
        pairs = obt(new["device"], new["subscription"].unionByName(earlier["subscription"]))
        if batch_id:
            pairs = pairs.unionByName(obt(earlier["device"], new["subscription"]))
        replace_partitions(pairs.withColumn(BATCH_ID, batch_of_row), out_path, schema=None, partition_by=(BATCH_ID,))

    both = streams[0].unionByName(streams[1], allowMissingColumns=True)
    return _run(both.writeStream.foreachBatch(join).option("checkpointLocation", checkpoint), available_now)


def joined_pairs(spark: SparkSession, out_path: str, device_feed: FeedSpec, subscription_feed: FeedSpec) -> DataFrame:
    """The big table that :func:`obt_stream` has written so far."""
    types = dict(subscription_feed.record + device_feed.record)
    return read_stream_table(spark, out_path, [(c, types[c]) for c in OBT_COLUMNS]).select(*OBT_COLUMNS)


def dedup_stream(
    spark: SparkSession,
    landing_dir: str,
    out_path: str,
    checkpoint: str,
    feed: FeedSpec,
    *,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each distinct record once, with its first arrival, however late it is delivered again.

    The seen records stay in the state store (no watermark bounds them, since a re-delivery may
    come at any time), each with its first arrival and the first and last micro-batch that held it.
    A micro-batch emits the records that no earlier one held, so files can be grouped freely.
    """
    use_disk_backed_state(spark)
    stream = landing_stream(spark, landing_dir, feed, files_per_trigger=files_per_trigger)
    # the time of a micro-batch is in its log, so a replayed one has the same
    seen = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(*feed.record_names).agg(
        F.min(LANDED_AT).alias(LANDED_AT), F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last")
    )

    def unseen(batch: DataFrame, _: int) -> DataFrame:
        return batch.where(F.col("_first") == F.col("_last")).select(*feed.record_names, LANDED_AT)

    writer = (
        seen.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out_path, unseen))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def watermarked_daily_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    counts_path: str,
    late_path: str,
    progress_path: str,
    checkpoint: str,
    feed: FeedSpec,
    *,
    delay_ms: int = TWO_DAYS_MS,
    available_now: bool = True,
) -> StreamingQuery:
    """Count reports per event day, dropping rows behind a watermark, one file per micro-batch.

    The watermark of micro-batch k is the greatest event time of batches before k minus
    ``delay_ms`` (none for the first batch); a row is counted when its time is at or after the
    watermark and otherwise counted as late in a side table.  A file is read once, for one small row per
    event day.  Each batch records its greatest event time in a small progress table, which is read when the
    stream starts and carried on in memory from there; everything is written per batch
    partition, so a replayed batch replaces its own output.
    """
    stream = landing_stream(spark, landing_dir, feed, files_per_trigger=1)
    greatest: dict[int, int | None] = {}  # event time up to a batch, for the last batch only

    def greatest_before(session: SparkSession, batch_id: int) -> int | None:
        if batch_id - 1 in greatest:
            return greatest[batch_id - 1]
        before = read_stream_table(session, progress_path, [("max_event_ms", "bigint")])
        return before.where(F.col(BATCH_ID) < batch_id).agg(F.max("max_event_ms")).first()[0]

    def process(batch: DataFrame, batch_id: int) -> None:
        session, t = batch.sparkSession, F.col("dt_current_timestamp")
        before = greatest_before(session, batch_id)
        late = F.lit(False) if before is None else t < before - delay_ms
        days = batch.where(t.isNotNull()).groupBy(epoch_ms_to_date(t).alias("event_date")).agg(
            F.count_if(~late).alias("rows"), F.count_if(late).alias("late_rows"), F.max(t).alias("max_event_ms")
        ).collect()
        newest = max((d["max_event_ms"] for d in days), default=None)
        counted = [d for d in days if d["rows"]]
        tables = {
            counts_path: {"event_date": pa.array([d["event_date"] for d in counted], pa.date32()), "rows": [d["rows"] for d in counted]},
            late_path: {"late_rows": [sum(d["late_rows"] for d in days)]},
            progress_path: {"max_event_ms": [newest]},
        }

        def write(path: str) -> None:
            columns = {name: pa.array(values, getattr(values, "type", pa.int64())) for name, values in tables[path].items()}
            out = session.createDataFrame(pa.table(columns)).coalesce(1).withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
            replace_partitions(out, path, schema=None, partition_by=(BATCH_ID,))

        # three writes of a few rows each, which take their time only to start and to commit
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(write, tables))
        greatest.clear()
        greatest[batch_id] = max((ms for ms in (before, newest) if ms is not None), default=None)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def daily_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    parts = read_stream_table(spark, counts_path, [("event_date", "date"), ("rows", "bigint")])
    return parts.groupBy("event_date").agg(F.sum("rows").cast("bigint").alias("rows"))


def wait(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Block until an available-now query has processed everything, surfacing its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
