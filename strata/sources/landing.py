"""Landing-area readers.

A landing frame is a feed's records plus two columns naming where each row came from:
``landing_file`` (the file that held it) and ``landed_at`` (when that file arrived).  Decoded feeds
stored as Parquet already have this shape; raw JSON-lines files get it from Spark's file metadata.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.specs import LANDED_AT, LANDING_FILE

DEVICE_FEED = "device_feed"
SUBSCRIPTION_FEED = "subscription_feed"
LANDING_LINES = "landing_lines"
LOAD_HISTORY = "load_history"


def read_named_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def device_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded device landing rows (records, ``landing_file``, ``landed_at``)."""
    return read_named_table(spark, folder, DEVICE_FEED)


def subscription_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded subscription landing rows (records, ``landing_file``, ``landed_at``)."""
    return read_named_table(spark, folder, SUBSCRIPTION_FEED)


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text lines of newly arrived landing files (``file_path``, ``feed``, ``line_no``, ...)."""
    return read_named_table(spark, folder, LANDING_LINES)


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Processed-file history left by earlier loads."""
    return read_named_table(spark, folder, LOAD_HISTORY)


def read_json_landing(
    spark: SparkSession,
    glob: str,
    schema: T.StructType | None = None,
    *,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read every JSON-lines file under ``glob`` into a landing frame.

    Without ``schema`` Spark infers one (fields sorted by name, integers as bigint, conflicts as
    string, malformed lines kept in ``_corrupt_record`` in permissive mode); an explicit schema
    saves the inference pass over the files.  The file path and modification time of each row
    become ``landing_file`` and ``landed_at``.
    """
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(glob)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(LANDING_FILE),
        F.col("_metadata.file_modification_time").alias(LANDED_AT),
    )


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``, whose content is not read: ``file_path``, and ``path`` to open it by."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("_metadata.file_path").alias("file_path"))


def read_raw_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of the given files, as ``file_path`` and ``line``."""
    exact = [re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths]
    return spark.read.text(exact).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
