"""Schema-checked Parquet tables addressed by path.

Parquet alone does not enforce a table schema: a wrongly typed append succeeds and breaks later
reads.  Every write here therefore first matches the DataFrame to the table's declared (or
first-written) schema by column name: extra columns and incompatible types fail before anything is
written, missing columns are filled with typed nulls, generated columns are computed from their
expressions, and the declared column order is restored.

Overwrites force static partition overwrite, so a replaced table keeps none of its old partitions;
incremental batch writes use dynamic partition overwrite, so a retried batch replaces exactly its
own partition and nothing else.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata.specs import struct


class SchemaMismatch(ValueError):
    """A DataFrame does not fit the schema of the table it is written to."""


# Lossless widenings accepted on write; everything else must match exactly.
_WIDENINGS = {
    (T.ByteType(), T.ShortType()),
    (T.ByteType(), T.IntegerType()),
    (T.ByteType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.ShortType(), T.LongType()),
    (T.IntegerType(), T.LongType()),
    (T.FloatType(), T.DoubleType()),
}


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def _fits(source: T.DataType, target: T.DataType) -> bool:
    s, t = _strip_nullability(source), _strip_nullability(target)
    if s == t:
        return True
    if isinstance(s, T.NullType):
        return True
    return (s, t) in _WIDENINGS


@dataclass(frozen=True)
class TableSpec:
    """A table: its columns in order, partition columns and generated-column expressions."""

    name: str
    columns: list[tuple[str, str]] = field(hash=False)
    partition_by: tuple[str, ...] = ()
    generated: tuple[tuple[str, str], ...] = ()

    @property
    def schema(self) -> T.StructType:
        return struct(self.columns)

    @property
    def generated_map(self) -> dict[str, str]:
        return dict(self.generated)


def enforce_schema(
    df: DataFrame,
    schema: T.StructType,
    generated: dict[str, str] | None = None,
    *,
    what: str = "table",
) -> DataFrame:
    """Match ``df`` to ``schema`` by column name, or raise :class:`SchemaMismatch`.

    Extra columns and types that do not widen losslessly are rejected; missing columns become
    typed nulls; columns named in ``generated`` are computed from their SQL expressions (a value
    supplied by the writer must equal them, so it is not accepted at all).
    """
    generated = generated or {}
    target = {f.name: f.dataType for f in schema.fields}
    given = {f.name: f.dataType for f in df.schema.fields}
    extra = [c for c in given if c not in target]
    if extra:
        raise SchemaMismatch(f"{what}: columns not in the table schema: {extra}")
    supplied_generated = [c for c in generated if c in given]
    if supplied_generated:
        raise SchemaMismatch(f"{what}: generated columns may not be written: {supplied_generated}")
    bad = [
        f"{c}: {given[c].simpleString()} -> {target[c].simpleString()}"
        for c in given
        if not _fits(given[c], target[c])
    ]
    if bad:
        raise SchemaMismatch(f"{what}: incompatible column types: {bad}")
    out = df
    if generated:
        filled = {}
        for c in schema.fieldNames():
            if c in generated:
                continue
            filled[c] = F.col(c).cast(target[c]) if c in given else F.lit(None).cast(target[c])
        base = df.select([v.alias(k) for k, v in filled.items()])
        out = base.withColumns({c: F.expr(e).cast(target[c]) for c, e in generated.items()})
        return out.select(schema.fieldNames())
    cols = [
        (F.col(c).cast(target[c]) if c in given else F.lit(None).cast(target[c])).alias(c)
        for c in schema.fieldNames()
    ]
    return out.select(cols)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p))


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema of the table at ``path``, or None when there is none yet."""
    if not table_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Whole current content of the table at ``path``, columns in declared order.

    Partition columns move to the end of a Parquet read; with ``schema`` they are reselected in
    declared order, and a missing table reads as empty instead of failing.
    """
    if schema is None:
        return spark.read.parquet(path)
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(schema.fieldNames())


def _writer(df: DataFrame, partition_by: tuple[str, ...] | list[str]):
    w = df.write.format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def append(
    df: DataFrame,
    path: str,
    *,
    schema: T.StructType | None = None,
    partition_by: tuple[str, ...] = (),
    generated: dict[str, str] | None = None,
) -> None:
    """Add rows to the table at ``path``, creating it on first use.

    The first write fixes the schema when none is declared; later appends must fit it.
    """
    spark = df.sparkSession
    fixed = schema if schema is not None else stored_schema(spark, path)
    if fixed is not None:
        df = enforce_schema(df, fixed, generated, what=path)
    _writer(df, partition_by).mode("append").save(path)


def append_entries(df: DataFrame, path: str, *, schema: T.StructType) -> None:
    """Add all rows of ``df`` to the table at ``path`` in one step, or none.

    Every call writes a folder of its own, so writers at the same time never disturb each other.
    """
    df = enforce_schema(df, schema, what=path).coalesce(1).withColumn("entry", F.lit(f"e-{uuid.uuid4().hex}"))
    replace_partitions(df, path, schema=None, partition_by=("entry",))


def overwrite(
    df: DataFrame,
    path: str,
    *,
    schema: T.StructType,
    partition_by: tuple[str, ...] = (),
    generated: dict[str, str] | None = None,
    marked: bool = True,
) -> None:
    """Replace the whole table at ``path``, across all partitions (static overwrite).

    Without ``marked`` the write leaves no marker that it has ended.
    """
    df = enforce_schema(df, schema, generated, what=path)
    (
        _writer(df, partition_by)
        .mode("overwrite")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(marked).lower())
        .option("partitionOverwriteMode", "static")
        .save(path)
    )


def table_folders(spark: SparkSession, root: str) -> dict[str, bool]:
    """Names of the folders under ``root``, and whether the write to each has ended."""
    if not table_exists(spark, root):
        return {}
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [st.getPath() for st in fs.listStatus(base) if st.isDirectory()]
    return {p.getName(): fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in folders}


def stored_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of the table under ``root``, oldest first.

    A version is a ``version=N`` folder; the marker that Spark leaves at the end of a write makes it
    complete.
    """
    names = [n for n, complete in table_folders(spark, root).items() if complete and n.startswith("version=")]
    return sorted(int(n.split("=", 1)[1]) for n in names)


def clear(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Replace the table at ``path`` by one without rows."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def version_path(root: str, version: int) -> str:
    return f"{root}/version={version}"


def replace_whole(df: DataFrame, root: str, *, publish: bool = True, **options) -> int:
    """Write ``df`` as the next version of the table under ``root``; ``options`` as in :func:`overwrite`.

    Readers take the last complete version, so they see the previous one until the write has ended,
    and go on seeing it if the write fails.  Earlier versions stay; delete them when no reader is left.
    Without ``publish`` the new version is complete only once :func:`publish_version` says so; the next
    write takes the place of one that never is.
    """
    version = max(stored_versions(df.sparkSession, root), default=0) + 1
    overwrite(df, version_path(root, version), marked=publish, **options)
    return version


def publish_version(spark: SparkSession, root: str, version: int) -> None:
    """Let readers see a version that was written without being published."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version_path(root, version)}/_SUCCESS")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()


def replace_partitions(
    df: DataFrame,
    path: str,
    *,
    schema: T.StructType | None,
    partition_by: tuple[str, ...],
) -> None:
    """Write ``df`` so that exactly the partitions it holds are replaced (dynamic overwrite).

    Rewriting the same batch partition twice leaves one copy; other partitions are untouched.
    """
    if schema is not None:
        df = enforce_schema(df, schema, what=path)
    (
        _writer(df, partition_by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .save(path)
    )


def declare_table(
    spark: SparkSession,
    qualified_name: str,
    spec: TableSpec,
    location: str,
) -> None:
    """Declare a named, typed, partitioned table at ``location`` unless it exists.

    Parquet catalog tables cannot carry ``GENERATED ALWAYS AS``; the generated expressions live in
    the spec and are applied by :func:`overwrite`.  An existing declaration with another schema or
    location is an error rather than being silently kept.
    """
    if "." in qualified_name:
        db = qualified_name.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    cols = ", ".join(f"`{n}` {t.upper()}" for n, t in spec.columns)
    parts = ", ".join(f"`{c}`" for c in spec.partition_by)
    ident = ".".join(f"`{p}`" for p in qualified_name.split("."))
    ddl = f"CREATE TABLE IF NOT EXISTS {ident} ({cols}) USING parquet"
    if parts:
        ddl += f" PARTITIONED BY ({parts})"
    ddl += f" LOCATION '{location}'"
    # partitions are found in the files, so the table can be pointed at others in one step
    managed, before = "spark.sql.hive.manageFilesourcePartitions", spark.conf.get("spark.sql.hive.manageFilesourcePartitions")
    spark.conf.set(managed, "false")
    try:
        spark.sql(ddl)
    finally:
        spark.conf.set(managed, before)
    existing = spark.table(qualified_name).schema
    want = [(f.name, _strip_nullability(f.dataType)) for f in spec.schema.fields]
    have = [(f.name, _strip_nullability(f.dataType)) for f in existing.fields]
    if sorted(map(str, want)) != sorted(map(str, have)):
        raise SchemaMismatch(f"{qualified_name} is declared with another schema: {have}")
    desc = spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").where("col_name = 'Location'").collect()
    if desc and location.rstrip("/") not in desc[0]["data_type"].rstrip("/"):
        raise SchemaMismatch(f"{qualified_name} is declared at {desc[0]['data_type']}")


def point_table(spark: SparkSession, qualified_name: str, location: str) -> None:
    """Let the declared table ``qualified_name`` show what is stored at ``location``.

    Readers by name see the old content or the new, never a missing or partial table.
    """
    ident = ".".join(f"`{p}`" for p in qualified_name.split("."))
    spark.sql(f"ALTER TABLE {ident} SET LOCATION '{location}'")
    spark.catalog.refreshTable(qualified_name)
