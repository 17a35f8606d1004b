"""Repeatable stratified Bernoulli sampling of the one big table.

Each row is kept independently with its stratum's probability.  The decision is a hash of the
row's content, its copy number among identical rows, and the seed, so the same seed gives the same
sample on any cluster and after any task retry (a random generator per partition would depend on
partitioning and row order).  Identical rows are grouped first, so a pair of grouped rows with
``m`` copies is expanded only into the copies that are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import skew_join
from strata.operators.marts import OBT_COLUMNS, OBT_DEVICE_COLUMNS, OBT_SUBSCRIPTION_COLUMNS

_SCALE = 1 << 30


def keep_probability(stratum: Column, fractions: dict, default: float) -> Column:
    """Per-row sampling probability from a {stratum value: fraction} map (None for null)."""
    expr = F.lit(float(default))
    for value, fraction in fractions.items():
        cond = stratum.isNull() if value is None else stratum == F.lit(value)
        expr = F.when(cond, F.lit(float(fraction))).otherwise(expr)
    return expr


CHUNK = 4096


def kept_copies(copies: Column, probability: Column, seed: int, content: list[Column]) -> Column:
    """Kept copy numbers of ``copies`` identical rows, as (chunk, kept count) draws.

    Copies are numbered 0..copies-1 and drawn one by one by hashing (seed, content, copy number).
    The numbers are split into chunks of at most ``CHUNK`` so no row ever holds more than ``CHUNK``
    draws, however many copies a group has.  Returns an array of kept counts, one per chunk.
    """
    threshold = (probability * F.lit(_SCALE)).cast("bigint")
    n = copies.cast("bigint")
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / CHUNK).cast("bigint"))

    def kept_in(chunk: Column) -> Column:
        start = chunk * CHUNK
        stop = F.least(n, start + CHUNK) - 1
        draws = F.sequence(start, stop)
        return F.size(
            F.filter(
                draws,
                lambda i: F.pmod(F.xxhash64(F.lit(seed), *content, i), F.lit(_SCALE)) < threshold,
            )
        )

    return F.transform(chunks, kept_in)


def sample_obt(
    devices: DataFrame,
    subscriptions: DataFrame,
    *,
    fractions: dict | None = None,
    default: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """A stratified sample of obt rows by ``plan`` (same columns as obt, no load times)."""
    fractions = fractions or {}
    d = devices.select(*OBT_DEVICE_COLUMNS).groupBy(*OBT_DEVICE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_cd")
    )
    s = (
        subscriptions.select("user_id", *OBT_SUBSCRIPTION_COLUMNS)
        .groupBy("user_id", *OBT_SUBSCRIPTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_cs"))
    )
    pairs = skew_join(d, s, "user_id")
    content = [F.col(c) for c in OBT_COLUMNS]
    p = keep_probability(F.col("plan"), fractions, default)
    copies = F.col("_cd") * F.col("_cs")
    # One row per chunk of copies (a chunk holds at most CHUNK draws), then one row per kept copy.
    chunked = pairs.select(
        *OBT_COLUMNS,
        F.explode(kept_copies(copies, p, seed, content)).alias("_kept"),
    )
    return chunked.where(F.col("_kept") > 0).select(
        *OBT_COLUMNS, F.explode(F.array_repeat(F.lit(1), F.col("_kept"))).alias("_one")
    ).drop("_one")
