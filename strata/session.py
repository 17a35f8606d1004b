"""Session-level helpers: time zone, scratch space for lineage cuts, and the load clock."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

Clock = Callable[[], _dt.datetime]


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so dates and timestamps never depend on the host."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the SparkContext or the ``spark.checkpoint.dir`` setting.  Only when neither is set
    (a local test session) a private temporary folder is registered, so lineage cuts still work.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="strata-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for tables written by one run."""
    return f"{checkpoint_root(spark)}/strata-{label}-{uuid.uuid4().hex[:12]}"


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(tz=_dt.timezone.utc)


def fixed_clock(value: _dt.datetime) -> Clock:
    """A clock that always returns ``value`` (UTC assumed when naive)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return lambda: value


def stepping_clock(start: _dt.datetime, step: _dt.timedelta = _dt.timedelta(seconds=1)) -> Clock:
    """A clock that advances by ``step`` on every reading; keeps layer load times ordered."""
    if start.tzinfo is None:
        start = start.replace(tzinfo=_dt.timezone.utc)
    state = {"t": start - step}

    def tick() -> _dt.datetime:
        state["t"] = state["t"] + step
        return state["t"]

    return tick


MiB = 1 << 20


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (a metadata listing, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += int(p.getFileSystem(conf).getContentSummary(p).getLength())
    return total


def recommended_settings(total_input_bytes: int, *, bytes_per_task: int = 256 * MiB) -> dict[str, str]:
    """Shuffle and scan sizing for a job over ``total_input_bytes`` of compressed input.

    Shuffle partitions are sized so each holds about ``bytes_per_task`` (Parquet roughly triples
    when decoded, so this keeps a task's shuffle block within executor memory); adaptive execution
    coalesces small partitions and splits skewed ones at run time.
    """
    partitions = max(8, -(-3 * total_input_bytes // bytes_per_task))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(bytes_per_task),
        "spark.sql.files.maxPartitionBytes": str(bytes_per_task),
        "spark.sql.shuffle.partitions": str(partitions),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str], *, override: bool = False) -> dict[str, str]:
    """Set each setting the session has not set explicitly (all of them with ``override``).

    Returns the settings that were applied.
    """
    applied = {}
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in settings.items():
        if override or key not in explicit:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
