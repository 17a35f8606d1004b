"""Duplicate detection, deduplication and latest-state upserts.

Repeated rows are found with grouped aggregations over the compared columns (null matches null in
grouping), which combine map-side before the shuffle.  The latest record per id is the maximum of
a struct ordered by the tie-break columns, also a partial aggregation: no per-id sort and no
window over all rows of one id, so a hot id costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _count() -> Column:
    return F.count(F.lit(1))


def exact_duplicates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Groups of rows equal in every listed column (default: all), with more than one copy."""
    columns = columns or df.columns
    return (
        df.groupBy(*columns)
        .agg(_count().alias("copies"))
        .where(F.col("copies") > 1)
    )


def redelivered_records(
    df: DataFrame,
    record: list[str],
    *,
    file_col: str = "landing_file",
    time_col: str = "landed_at",
) -> DataFrame:
    """Records found in more than one distinct file, with their first and last arrival."""
    return (
        df.groupBy(*record)
        .agg(
            F.countDistinct(file_col).alias("files"),
            F.min(time_col).alias("first_landed_at"),
            F.max(time_col).alias("last_landed_at"),
        )
        .where(F.col("files") > 1)
    )


def distinct_records(
    df: DataFrame, record: list[str], *, time_col: str = "landed_at", first_col: str = "first_landed_at"
) -> DataFrame:
    """Each distinct record once (null matching null), with its earliest arrival."""
    return df.groupBy(*record).agg(F.min(time_col).alias(first_col))


def latest_by_key(
    df: DataFrame,
    key: str,
    order: list[str],
    keep: list[str],
) -> DataFrame:
    """One row per non-null ``key``: the row greatest by ``order`` (nulls rank lowest).

    ``order`` lists the tie-break columns, most significant first; ``keep`` lists the output
    columns.  Rows still tied on every order column may differ only if the source disagrees with
    itself; the greatest of their remaining values wins, deterministically.
    """
    rest = [c for c in keep if c not in order and c != key]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"k_{c}") for c in rest])
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_best"))
    )
    out = {key: F.col(key)}
    for i, c in enumerate(order):
        out[c] = F.col("_best")[f"o{i}"]
    for c in rest:
        out[c] = F.col("_best")[f"k_{c}"]
    return best.select(*[out[c].alias(c) for c in keep])


def upsert_latest(
    state: DataFrame | None,
    updates: DataFrame,
    key: str,
    order: list[str],
    keep: list[str],
) -> DataFrame:
    """Merge ``updates`` into a current-state table by ``key``.

    New keys are inserted; an existing key is replaced only by a record greater in ``order``
    (newer).  Because the winner is a maximum, merging files one by one in any order gives the
    same table as merging them all at once.
    """
    carried = keep + [c for c in order if c not in keep]
    rows = updates.select(*carried)
    if state is not None:
        rows = state.select(*carried).unionByName(rows)
    return latest_by_key(rows, key, order, carried).select(*keep)
