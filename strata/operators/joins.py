"""Skew-aware many-to-many equi-join.

One account can hold a large share of all rows (a device lab reporting from thousands of test
devices), and many rows on both sides multiply.  A plain shuffle join makes all pairs of a key in one
task.  Here the pairs of every key are counted beforehand from both sides' pre-aggregated row counts.
A key with too many is dealt over a grid: each row of the left side gets one of its lines, each row
of the right side one of its columns, and every cell is joined on its own.  A pair has exactly one
cell, and a retried task deals the rows alike because only their content decides.

The table of hot keys is broadcast.  Its size is bounded by construction: a key qualifies only with more
than 1 / ``max_hot_keys`` of all pairs, so at most ``max_hot_keys`` keys do, however many keys the data
has.  All others take the ordinary shuffle path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LINE, _COLUMN = "_line", "_column"
_LINES, _COLUMNS = "_lines", "_columns"


def hot_keys(left: DataFrame, right: DataFrame, key: str, *, rows_per_split: int, max_hot_keys: int = 100_000) -> DataFrame:
    """Keys with more than ``rows_per_split`` pairs, and the lines and columns to deal them over.

    The threshold rises with all pairs, so the result has at most ``max_hot_keys`` rows.
    """
    n, m = (side.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(c)) for side, c in ((left, "_n"), (right, "_m")))
    counts = n.join(m, key).withColumn("_pairs", F.col("_n") * F.col("_m"))
    total = counts.agg(F.sum("_pairs").alias("_total"))
    most = F.greatest(F.lit(float(rows_per_split)), F.col("_total") / F.lit(max_hot_keys))
    cells = F.col("_pairs") / most
    # as many lines to columns as there are left to right rows: the fewest copies of rows
    lines = F.least("_n", F.greatest(F.lit(1.0), F.ceil(F.sqrt(cells * F.col("_n") / F.col("_m")))))
    return (
        counts.where(F.col("_pairs") > rows_per_split).crossJoin(F.broadcast(total)).where(F.col("_pairs") > most)
        .withColumn(_LINES, lines.cast("int"))
        .select(key, _LINES, F.ceil(cells / F.col(_LINES)).cast("int").alias(_COLUMNS))
    )


def deal_rows(side: DataFrame, hot: DataFrame, key: str, own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
    """Give every row one place along its ``own`` direction of the grid and all along the ``other``.

    A direction is the name of the place and of the column of ``hot`` with the number of places.
    """
    place, places = own
    chosen: Column = F.pmod(F.xxhash64(*side.columns), F.coalesce(places, F.lit(1))).cast("int")
    every = F.sequence(F.lit(0), F.coalesce(other[1], F.lit(1)) - 1)
    dealt = side.join(hot, key, "left").withColumn(place, chosen)
    return dealt.withColumn(other[0], F.explode(every)).drop(places, other[1])


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    spread_by: tuple[str, ...] = (),
    rows_per_split: int = 2_000_000,
    max_hot_keys: int = 100_000,
) -> DataFrame:
    """Inner equi-join on ``key`` that makes at most about ``rows_per_split`` pairs of a key in one task.

    Null keys never match.  The result has the key once plus the other columns of both sides, but for
    ``spread_by``: columns of both sides, such as a time, that only tell a hot key's rows apart.  Rows
    equal in all columns stay together.  Without hot keys the plan is a plain shuffle join that does
    not read ``spread_by``.
    """
    left, right = (side.where(F.col(key).isNotNull()) for side in (left, right))
    found = hot_keys(left, right, key, rows_per_split=rows_per_split, max_hot_keys=max_hot_keys).collect()
    on = [key]
    columns = [key, *(c for side in (left, right) for c in side.columns if c != key and c not in spread_by)]
    if found:
        schema = f"`{key}` {left.schema[key].dataType.simpleString()}, {_LINES} int, {_COLUMNS} int"
        hot = F.broadcast(left.sparkSession.createDataFrame([tuple(r) for r in found], schema))
        line, column = (_LINE, _LINES), (_COLUMN, _COLUMNS)
        left, right = deal_rows(left, hot, key, line, column), deal_rows(right, hot, key, column, line)
        on += [_LINE, _COLUMN]
        # cells are small to read and large to join, so a fixed number of tasks keeps them from being put together
        cells = sum(r[_LINES] * r[_COLUMNS] for r in found)
        tasks = max(2 * cells, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        left, right = (side.drop(*spread_by).repartition(tasks, *on) for side in (left, right))
        return left.join(right, on).select(*columns)
    return left.drop(*spread_by).join(right.drop(*spread_by), on).select(*columns)
