"""Global ranking of groups by a count without a single-partition window over all groups.

``RANK() OVER (ORDER BY count DESC)`` over every user sends all users to one task.  The rank of a
group only depends on how many groups have a larger count, so it is computed on the histogram of
counts instead: count the groups per distinct count, take a running sum over that histogram in
descending order, and join the ranks back.  A table of N rows has at most sqrt(2N) distinct group
sizes (the sizes 1..k of k distinct values already sum to k(k+1)/2 rows), so the histogram window
and the broadcast of its ranks are bounded by sqrt(2N) rows, whatever the number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_histogram(counts: DataFrame, count_col: str, groups_col: str = "users") -> DataFrame:
    """Number of groups per distinct count value."""
    return counts.groupBy(count_col).agg(F.count(F.lit(1)).alias(groups_col))


def ranks_of_counts(
    histogram: DataFrame,
    count_col: str,
    groups_col: str = "users",
    rank_col: str = "rank",
) -> DataFrame:
    """Competition rank (1, 1, 3) of each distinct count: 1 + groups with a larger count."""
    above = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return histogram.select(
        count_col,
        groups_col,
        (F.coalesce(F.sum(groups_col).over(above), F.lit(0)) + 1).cast("int").alias(rank_col),
    )


def rank_groups_by_count(counts: DataFrame, count_col: str, rank_col: str = "rank") -> DataFrame:
    """Attach the competition rank of every group by ``count_col`` descending."""
    ranks = ranks_of_counts(count_histogram(counts, count_col, "_groups"), count_col, "_groups", rank_col)
    joined = counts.join(F.broadcast(ranks.drop("_groups")), count_col, "inner")
    return joined.select(*counts.columns, rank_col)


def top_groups_by_rank(counts: DataFrame, count_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Groups whose rank is at most ``k``, ties at the boundary included, ordered by rank."""
    ranks = ranks_of_counts(count_histogram(counts, count_col, "_groups"), count_col, "_groups", rank_col)
    kept = ranks.where(F.col(rank_col) <= k).drop("_groups")
    joined = counts.join(F.broadcast(kept), count_col, "inner")
    return joined.select(*counts.columns, rank_col)
