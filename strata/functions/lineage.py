"""Lineage stamps added at each layer.

Bronze rows get six columns (load time, source system, input schema as JSON, operator, rows in
the batch, base format); silver and gold rows each get their own load time.  Load times come from
an injectable clock that is read once per layer, so every row of one layer run shares one value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.specs import BASE_FORMAT, SOURCE_SYSTEM


def ingestion_time(instant: _dt.datetime) -> Column:
    """A timestamp literal for a load time read from the clock."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=_dt.timezone.utc)
    return F.lit(instant).cast("timestamp")


def schema_json(schema: T.StructType) -> Column:
    """The input schema as JSON text, as a string literal."""
    return F.lit(schema.json())


def stamp_bronze(
    df: DataFrame,
    *,
    loaded_at: _dt.datetime,
    rows_written: int,
    operator: str,
    source_system: str = SOURCE_SYSTEM,
    base_format: str = BASE_FORMAT,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Append the six bronze lineage columns, in order.

    ``rows_written`` is the size of the batch being loaded; callers count the same DataFrame they
    write.  ``schema`` defaults to the schema of ``df`` itself.
    """
    return df.withColumns(
        {
            "bronze_ingestion_time": ingestion_time(loaded_at),
            "bronze_source_system": F.lit(source_system),
            "bronze_schema": schema_json(schema if schema is not None else df.schema),
            "bronze_user_name": F.lit(operator).cast("string"),
            "bronze_rows_written": F.lit(int(rows_written)).cast("bigint"),
            "bronze_base_format": F.lit(base_format),
        }
    )


def stamp_silver(df: DataFrame, *, loaded_at: _dt.datetime) -> DataFrame:
    """Append ``silver_ingestion_time``."""
    return df.withColumn("silver_ingestion_time", ingestion_time(loaded_at))


def stamp_gold(df: DataFrame, *, loaded_at: _dt.datetime) -> DataFrame:
    """Append ``gold_ingestion_time``."""
    return df.withColumn("gold_ingestion_time", ingestion_time(loaded_at))


def content_hash(rows: DataFrame, columns: list[str]) -> Column:
    """Aggregate of ``rows`` that tells whether two files hold the same records.

    Order doesn't matter; repeated rows and nulls do.  A column that ``rows`` lack counts as null.
    """
    values = [F.col(c).cast("string") if c in rows.columns else F.lit(None).cast("string") for c in columns]
    row = F.xxhash64(*[x for v in values for x in (v.isNull(), v)])
    halves = (F.shiftright(row, 32), row.bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.concat_ws(":", F.count(F.lit(1)).cast("string"), *[F.sum(half).cast("string") for half in halves])
