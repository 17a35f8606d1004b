"""Interleave sources so that every stretch of the result holds them in their target weights.

Documents of a source are dealt into blocks.  Block ``j`` of a source with the share ``w`` of all
slots may not run before slot ``j / w`` and must run before slot ``(j + 1) / w``; in every slot the
released block with the earliest deadline runs.  This fair schedule keeps each source within one block
of its share at every moment, however long the mix is, until a source has run out.

A slot depends on all earlier ones, so the schedule is worked out in one pass over the blocks, from
the sizes of the sources alone.  It takes eight bytes a block; documents never leave the executors.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Schedules of up to so many blocks are sent to every executor; longer ones are joined by a shuffle.
BROADCAST_BLOCKS = 10_000_000


def source_shares(docs: DataFrame, weights: dict[str, float] | None, exponent: float) -> dict[str | None, tuple[int, float]]:
    """Number of documents and share of the mix of every source.

    Sources that ``weights`` leaves out, or all, weigh as their number of documents to ``exponent``,
    so an exponent below 1 favours small sources.
    """
    sizes = {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    own = {s: (weights or {}).get(s) for s in sizes}
    weight = {s: float(n) ** exponent if own[s] is None else float(own[s]) for s, n in sizes.items()}
    if not all(0 <= w < float("inf") for w in weight.values()):
        raise ValueError("weights must be finite and not negative")
    total = sum(weight.values()) or 1.0
    return {s: (sizes[s], weight[s] / total) for s in sorted(sizes, key=lambda s: (s is not None, s))}


def fair_schedule(shares: list[float], blocks: list[int]) -> Iterator[int]:
    """The source that runs in each slot, until all have run their number of ``blocks``.

    Every source has a block at least.  Once one has run out the others share its slots in proportion.
    """
    unit = 1 << 60  # whole numbers, so that the shares that are left add up exactly
    parts = [max(1, round(share * unit)) for share in shares]
    whole = left = sum(parts)
    spacing = [whole / part for part in parts]
    done = [0] * len(parts)
    waiting, released = [(0.0, i) for i in range(len(parts))], []
    start, slots, step = 0.0, 0, 1.0  # a slot takes longer when fewer sources are left to fill it
    while waiting or released:
        now = start + slots * step
        if not released and waiting[0][0] >= now + step:
            start, slots = waiting[0][0], 0
            now = start
        # a release at the very end of a slot belongs to the next one
        while waiting and (waiting[0][0] <= now or waiting[0][0] < now + step * (1 - 1e-6)):
            _, i = heappop(waiting)
            heappush(released, ((done[i] + 1) * spacing[i], i))
        slots += 1
        if not released:
            continue
        _, i = heappop(released)
        yield i
        done[i] += 1
        if done[i] < blocks[i]:
            heappush(waiting, (done[i] * spacing[i], i))
        elif left > parts[i]:
            left -= parts[i]
            start, slots, step = start + slots * step, 0, whole / left


def _slots_of_blocks(shares: list[float], blocks: list[int], period: int) -> Iterator[tuple[int, int, list[int]]]:
    """The slots of every ``period`` consecutive blocks of a source: source, number of the lot, slots."""
    slots = [array("q") for _ in blocks]
    lots = [0] * len(blocks)
    for slot, i in enumerate(fair_schedule(shares, blocks)):
        slots[i].append(slot)
        if len(slots[i]) == period:
            yield i, lots[i], slots[i].tolist()
            slots[i], lots[i] = array("q"), lots[i] + 1
    for i, rest in enumerate(slots):
        if rest:
            yield i, lots[i], rest.tolist()


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, *, exponent: float = 0.5, block_rows: int = 16,
    period: int = 1000, rows_per_task: int = 10_000, seed: int = 0,
) -> DataFrame:
    """All documents, in a column ``row`` with all their columns, and their ``position`` in the mix.

    Positions are unique and ascending; they have gaps where the last block of a source is not full.
    When a source has run out the others go on in their shares.  Within a source documents come in the
    order of a hash of their id, which deals a large source out over many tasks.  Documents without a
    source form a source.  Repeated rows keep separate positions.  An empty table gives an empty result.
    The schedule is stored in rows of ``period`` blocks.
    """
    spark = docs.sparkSession
    shares = source_shares(docs, weights, exponent)
    blocks = [-(-n // block_rows) for n, _ in shares.values()]
    lots = spark.createDataFrame(
        list(_slots_of_blocks([share for _, share in shares.values()], blocks, period)), "_i int, _lot long, slots array<long>"
    )
    sources = spark.createDataFrame(
        [(s, i, -(-n // rows_per_task)) for i, (s, (n, _)) in enumerate(shares.items())],
        T.StructType([T.StructField("_s", docs.schema["source"].dataType), *T.StructType.fromDDL("i int, parts long").fields]),
    )
    dealt = docs.select(F.struct("*").alias("row"), F.col("source").alias("_source"), F.xxhash64("doc_id", F.lit(seed)).alias("_key"))
    dealt = dealt.join(F.broadcast(sources), F.col("_source").eqNullSafe(F.col("_s"))).select(
        "row", "i", "_key", F.pmod(F.col("_key"), F.col("parts")).alias("part")
    )
    sizes = dealt.groupBy(F.col("i").alias("_i"), F.col("part").alias("_p")).agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("_i").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_i", "_p", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    in_part = Window.partitionBy("i", "part").orderBy("_key", "row.doc_id")
    numbered = (
        dealt.select("*", (F.row_number().over(in_part) - 1).alias("n"))
        .join(before, (F.col("i") == F.col("_i")) & (F.col("part") == F.col("_p")))
        .select("row", "i", (F.col("n") + F.col("before")).alias("n"))
        .withColumn("block", F.floor(F.col("n") / block_rows))
    )
    place = F.broadcast(lots) if sum(blocks) <= BROADCAST_BLOCKS else lots
    slot = F.get("slots", (F.col("block") % period).cast("int"))
    return numbered.join(place, (F.col("i") == F.col("_i")) & (F.floor(F.col("block") / period) == F.col("_lot"))).select(
        "row", (slot * block_rows + F.col("n") % block_rows).alias("position")
    )


def in_mix_order(docs: DataFrame, weights: dict[str, float] | None = None, *, position: str | None = None, **options) -> DataFrame:
    """The documents themselves, sorted by their position in the mix across all partitions.

    Files that are written from the result and read again come in another order.  ``position`` names a
    column, added or replaced, that holds each document's place and brings the order back.
    """
    mixed = mix_sources(docs.drop(position) if position else docs, weights, **options)
    place = [F.col("position").alias(position)] if position else []
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select("row.*", *place)


def source_mix(spark, folder: str) -> DataFrame:
    """Position of every document in ``folder`` in a mix that favours small sources."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs).select("row.doc_id", "row.source", "position")
