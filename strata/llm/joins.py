"""Join to a table with unique keys when a few keys may hold a large share of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in this many is frequent, so there are fewer frequent keys than this.
FREQUENT = 1000


def join_unique(rows: DataFrame, unique: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with the columns of ``unique``, which has one row per key ``on``; rows without one go.

    Frequent keys are joined where their rows are; their part of ``unique``, at most ``FREQUENT`` rows,
    goes to every task.  All others are shuffled.  Null keys match nothing.  ``rows`` is read three times:
    give a stored table.
    """
    share = rows.count() / FREQUENT
    frequent = rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > share).drop("_rows")
    few = frequent.dropna().collect()  # fewer than FREQUENT keys
    if not few:
        return rows.join(unique, on)
    keys = F.broadcast(rows.sparkSession.createDataFrame(few, frequent.schema))
    common = rows.join(F.broadcast(unique.join(keys, on)), on)
    return reduce(DataFrame.unionByName, [common, rows.join(keys, on, "left_anti").join(unique, on)])
