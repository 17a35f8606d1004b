"""The list of users erased from a lake, by which later loads leave their rows out.

The list holds SHA-256 hashes, so it names no user, though whoever knows an id can look it up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.lake import Lake
from strata.sinks.tables import read_table, table_exists
from strata.sources.raw_json import CORRUPT
from strata.specs import struct

USER = "_user"
#: ``erasure`` names the request; its last entry has no user and says that the request is done.
ERASED_SCHEMA = struct([("erasure", "string"), ("user_hash", "string"), ("recorded_at", "timestamp")])


def hash_user(user_id: Column) -> Column:
    return F.sha2(user_id.cast("string"), 256)


def named_user(rows: DataFrame) -> Column:
    """The user of each row as text; a malformed line is searched for the id that it names."""
    user = F.col("user_id").cast("string")
    if CORRUPT in rows.columns:
        named = F.regexp_extract(CORRUPT, r'"user_id"\s*:\s*"?(-?\d+)', 1)
        user = F.coalesce(user, F.when(named != "", named))
    return user


def with_user(rows: DataFrame) -> DataFrame:
    """``rows`` with the hash of their user."""
    return rows.withColumn(USER, hash_user(named_user(rows)))


def users_among(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """The users that ``rows`` name, as text, whose hash is in ``hashes`` (``user_hash``), each once.

    Whole rows are matched with these short ids, as a hash in every row would outweigh the row itself.
    """
    users = rows.select(named_user(rows).alias(USER)).where(F.col(USER).isNotNull()).distinct()
    return users.join(hashes, hash_user(F.col(USER)) == F.col("user_hash"), "left_semi")


def mark_users(rows: DataFrame, users: DataFrame, *, bits_per_user: int = 8) -> DataFrame:
    """``rows`` with ``_marked``: false only if their ``USER`` is surely not among ``users``, which holds each user once.

    Every task gets a few bits for each of the users, set by the hash of their ids, so no row is shuffled.
    """
    slot = F.pmod(F.xxhash64(USER), F.lit(bits_per_user * max(1, users.count())))
    bucket, place = F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot)
    marks = users.groupBy(bucket).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.col("_bits").isNotNull() & (F.getbit(byte, (place % 8).cast("int")) == 1)
    found = rows.withColumn("_bucket", bucket).join(F.broadcast(marks), "_bucket", "left")
    return found.select(*rows.columns, marked.alias("_marked"))


def leave_out(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` without those whose ``USER`` is among ``users``, which holds each user once.

    Only marked rows are shuffled to be compared exactly; these are little more than those to leave out.
    """
    marked = mark_users(rows, users)
    staying, others = (marked.where(c).drop("_marked") for c in ("not _marked", "_marked"))
    # Spark would carry out an anti-join before the marks are looked at, and shuffle all rows for it
    compared = others.join(users.withColumn("_gone", F.lit(True)), USER, "left").where("_gone is null")
    return staying.unionByName(compared.select(*rows.columns))


def read_erased(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.erased, ERASED_SCHEMA)


def without_erased(rows: DataFrame, lake: Lake) -> DataFrame:
    """``rows`` without those of erased users; the very same frame if nobody was erased from the lake."""
    spark = rows.sparkSession
    if "user_id" not in rows.columns or not table_exists(spark, lake.erased):
        return rows
    gone = read_erased(spark, lake).select(F.col("user_hash").alias(USER)).distinct()
    return with_user(rows).join(gone, USER, "left_anti").drop(USER)
