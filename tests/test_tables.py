import datetime as dt

import pytest

from strata.sinks.tables import (
    SchemaMismatch,
    append,
    enforce_schema,
    overwrite,
    read_table,
    replace_partitions,
)
from strata.specs import struct

SCHEMA = struct([("id", "bigint"), ("name", "string"), ("day", "date")])


def test_enforce_fills_missing_and_widens(spark):
    df = spark.createDataFrame([(1,)], "id int")
    out = enforce_schema(df, SCHEMA)
    assert out.schema == SCHEMA
    assert out.first()["name"] is None


def test_enforce_rejects_extra_and_narrowing(spark):
    with pytest.raises(SchemaMismatch):
        enforce_schema(spark.createDataFrame([(1, "x")], "id bigint, extra string"), SCHEMA)
    with pytest.raises(SchemaMismatch):
        enforce_schema(spark.createDataFrame([("1",)], "id string"), SCHEMA)


def test_append_keeps_first_schema_and_rejects_bad_batch(spark, tmp_path):
    path = str(tmp_path / "t")
    append(spark.createDataFrame([(1, "a")], "id bigint, name string"), path)
    with pytest.raises(SchemaMismatch):
        append(spark.createDataFrame([("2", "b")], "id string, name string"), path)
    append(spark.createDataFrame([(3,)], "id bigint"), path)
    rows = sorted((r["id"], r["name"]) for r in spark.read.parquet(path).collect())
    assert rows == [(1, "a"), (3, None)]


def test_static_overwrite_drops_old_partitions(spark, tmp_path):
    path = str(tmp_path / "g")
    gen = {"day": "CAST(ts AS DATE)"}
    schema = struct([("id", "bigint"), ("ts", "timestamp"), ("day", "date")])
    first = spark.createDataFrame([(1, dt.datetime(2025, 1, 5, 12))], "id bigint, ts timestamp")
    second = spark.createDataFrame([(2, dt.datetime(2025, 1, 6, 12))], "id bigint, ts timestamp")
    overwrite(first, path, schema=schema, partition_by=("day",), generated=gen)
    overwrite(second, path, schema=schema, partition_by=("day",), generated=gen)
    got = [(r["id"], str(r["day"])) for r in read_table(spark, path, schema).collect()]
    assert got == [(2, "2025-01-06")]


def test_replace_partitions_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "b")
    batch = spark.createDataFrame([(1, 7), (2, 7)], "id bigint, batch_id bigint")
    other = spark.createDataFrame([(3, 8)], "id bigint, batch_id bigint")
    replace_partitions(batch, path, schema=None, partition_by=("batch_id",))
    replace_partitions(other, path, schema=None, partition_by=("batch_id",))
    replace_partitions(batch, path, schema=None, partition_by=("batch_id",))
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_read_missing_table_is_empty(spark, tmp_path):
    df = read_table(spark, str(tmp_path / "nothing"), SCHEMA)
    assert df.count() == 0 and df.schema == SCHEMA


def test_generated_column_cannot_be_written(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 1, 1))], "id bigint, day date")
    with pytest.raises(SchemaMismatch):
        enforce_schema(df, SCHEMA, {"day": "current_date()"})
