"""Group near-duplicate documents by the word shingles they share.

A document's sketch holds the least hashes of its shingles, all from one hash function.  Inverted lists
of sketch values propose pairs, the sketch of a pair's union estimates their similarity, and the whole
shingle sets decide.  Documents with equal sets are one node from the start, so copies cost nothing.

Two sets with a Jaccard similarity of 0.8 share most of their sketches, hence at least one value among
the rarest of each; only those are listed.  A list of more than ``SMALL_LIST`` documents comes from a
large family of near copies.  All its members are compared too, but in blocks: tasks get the texts of
two blocks each and pass over pairs that are linked already, so no row per pair is ever made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import map_texts, parts_of, texts_of, windows, word_hashes
from strata.operators.graph import connected_components

SKETCH = 128
SMALL_LIST = 64
#: Shingles of the documents in a block of a long list.
BLOCK = 1 << 20
#: Of a union's 128 least hashes a similar pair shares 102 on average and 75 or more but once in 10^9.
LEAST_SHARED = 75
#: Five standard errors of the estimate below 0.8.
LEAST_ESTIMATE = 0.62


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of all runs of ``size`` words, ASCII letters in lower case.

    A text of fewer words has one run of all of them, a text without words none.
    """
    hashes, at = word_hashes([t.lower() for t in texts])
    words = (hashes[a:b] for a, b in zip(at[:-1], at[1:]))
    return [np.unique(windows(w, min(size, len(w))) if len(w) else w).view(np.int64) for w in words]


def _digest(shingles: np.ndarray) -> int:
    """A 64-bit digest of a sorted set."""
    weights = np.arange(1, len(shingles) + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return int((windows(shingles.view(np.uint64), 1) * (weights | np.uint64(1))).sum(dtype=np.uint64).view(np.int64))


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def compute(texts: list[bytes]) -> dict[str, object]:
        sets = shingle_sets(texts, size)
        return {"n_shingles": [len(s) for s in sets], "node": [_digest(s) if len(s) else None for s in sets],
                "sketch": [np.sort(s.view(np.uint64))[:SKETCH].view(np.int64) for s in sets]}

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return map_texts(keyed, compute, "n_shingles long, node long, sketch array<long>", keep=("doc_id", "text_key"))


def _common_values(nodes: DataFrame, sample: int = 20_000, most: int = 50_000) -> tuple[np.ndarray, np.ndarray]:
    """Sketch values that recur in a bounded sample, and how often; they only order a node's values."""
    share = min(1.0, sample / max(1, nodes.count()))  # digests are spread evenly over all 64-bit numbers
    chosen = nodes.where(F.col("node") <= int((share - 0.5) * (2**64 - 2**12))).select("sketch")
    counts = chosen.select(F.explode("sketch").alias("v")).groupBy("v").count().where("count > 2")
    found = counts.orderBy(F.desc("count"), "v").limit(most).toPandas().sort_values("v")
    return found["v"].to_numpy(np.int64), found["count"].to_numpy(np.int64)


def _inverted_lists(nodes: DataFrame) -> DataFrame:
    """The rarest sketch values of every node, as many as a similar node must share one of."""
    values, counts = _common_values(nodes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = []
            for n, sketch in zip(batch.column("n_shingles").to_pylist(), batch.column("sketch")):
                own = sketch.values.to_numpy()
                least = math.ceil(0.8 * len(own)) if n <= SKETCH else LEAST_SHARED
                times = np.zeros(len(own), np.int64)
                if len(values):
                    at = np.minimum(np.searchsorted(values, own), len(values) - 1)
                    times = np.where(values[at] == own, counts[at], 0)
                picked.append(own[np.argsort(times, kind="stable")[: len(own) - least + 1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("n_shingles"), pa.array(picked, pa.list_(pa.int64()))],
                names=["node", "n_shingles", "values"],
            )

    listed = nodes.select("node", "n_shingles", "sketch").mapInArrow(run, "node long, n_shingles long, values array<long>")
    return listed.select("node", "n_shingles", F.explode("values").alias("value"))


def _pairs_of_short_lists(shared: DataFrame) -> DataFrame:
    """Distinct pairs of nodes of similar size that share a value of a short list, ``a < b``."""
    short = shared.where(F.col("members") <= SMALL_LIST)
    left = short.select("value", F.col("node").alias("a"), F.col("n_shingles").alias("n"))
    right = short.select("value", F.col("node").alias("b"), F.col("n_shingles").alias("m"))
    alike = 5 * F.least("n", "m") >= 4 * F.greatest("n", "m")
    return left.join(right, "value").where((F.col("a") < F.col("b")) & alike).select("a", "b").distinct()


def _families(shared: DataFrame) -> DataFrame:
    """``family, node, n_shingles``: the members of all long lists.

    Near copies share many values, so their lists have nearly the same members.  A list joins the one
    that is the longest for at least half of its members; whoever shares a list shares a family.
    """
    long = shared.where(F.col("members") > SMALL_LIST)
    longest = long.groupBy("node").agg(F.max(F.struct("members", "value"))["value"].alias("into"))
    votes = long.join(longest, "node").groupBy("value", "members", "into").agg(F.count(F.lit(1)).alias("votes"))
    chosen = votes.groupBy("value", "members").agg(F.max(F.struct("votes", "into")).alias("most")).select(
        "value", F.when(2 * F.col("most.votes") >= F.col("members"), F.col("most.into")).otherwise(F.col("value")).alias("family")
    )
    return long.join(chosen, "value").select("family", "node", "n_shingles").distinct()


def _links_in_block_pair(
    nodes: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that connect all members with a similarity of ``percent`` percent, as few as will do.

    If there are two sides, only pairs across them are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    nodes, side, sets = nodes[order], side[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(ids, np.cumsum(size)[:-1])
    # ids follow signed values; sketches hold the least unsigned ones, which begin at zero
    turn = np.searchsorted(values, 0)
    sketches = [np.roll(s, -np.searchsorted(s, turn))[:SKETCH] for s in sets]
    sketch_size = np.minimum(size, SKETCH)
    at = np.concatenate(([0], np.cumsum(sketch_size)))
    sketched = np.concatenate(sketches)
    both_sides = side.min() != side.max()
    label, links = np.arange(len(sets)), []
    marked = np.zeros(len(values), bool)
    for i in range(len(sets) - 1):
        end = np.searchsorted(size, 100 * size[i] // percent, side="right")
        wanted = label[i + 1 : end] != label[i]
        if both_sides:
            wanted &= side[i + 1 : end] != side[i]
        if not wanted.any():
            continue
        marked[sketches[i]] = True
        common = np.add.reduceat(marked[sketched[at[i + 1] : at[end]]], at[i + 1 : end] - at[i + 1], dtype=np.int64)
        marked[sketches[i]] = False
        union = np.minimum(SKETCH, sketch_size[i] + sketch_size[i + 1 : end] - common)
        marked[sets[i]] = True
        for j in i + 1 + np.flatnonzero(wanted & (common >= LEAST_ESTIMATE * union)):
            if label[i] != label[j]:
                shared = np.count_nonzero(marked[sets[j]])
                if 100 * shared >= percent * (size[i] + size[j] - shared):
                    links.append((int(nodes[i]), int(nodes[j])))
                    label[label == label[j]] = label[i]
        marked[sets[i]] = False
    return links


def _links_in_families(families: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect the near-duplicates of every family, each pair of its blocks in a task of its own."""
    blocks = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = families.join(blocks, "family").select(
        "family", "node", block.alias("side"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    ).select("family", "node", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))

    def run(cell: pa.Table) -> pa.Table:
        side, nodes = cell.column("side").to_numpy(), cell.column("node").to_numpy()
        found = []
        if cell.column("low")[0] == cell.column("high")[0] or side.min() != side.max():
            parts = cell.select(["text"]).to_batches()
            sets = [s for part in parts for piece in parts_of(part, "text") for s in shingle_sets(texts_of(piece, "text"), size)]
            found = _links_in_block_pair(nodes, sets, side, percent)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.join(texts, "node").groupBy("family", "low", "high").applyInArrow(run, "a long, b long")


def _estimated_alike(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs whose union sketch does not rule a similarity of 0.8 out."""
    sketches = nodes.select("node", "sketch")
    both = pairs.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = (side.values.to_numpy().view(np.uint64) for side in (left, right))
                every = np.sort(np.concatenate((a, b)))
                twice = every[1:] == every[:-1]
                first = np.append(True, ~twice)
                within = np.cumsum(first)[1:][twice] <= SKETCH
                keep.append(within.sum() >= LEAST_ESTIMATE * min(SKETCH, int(first.sum())))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose whole shingle sets have at least ``percent`` percent of their union in common."""
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(texts_of(batch, "left"), texts_of(batch, "right")):
                a, b = shingle_sets([left, right], size)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    ``percent`` percent (80 or more) or above; ``component_id`` is the least id that links lead to, and
    only that document is kept.  Texts without words, null ones too, are linked with nothing.  Rows
    with the same id and text are copies and share a component; each comes back.
    """
    return _grouped(docs, shingle_words, percent).drop("text_key")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The groups with a ``text_key``, which tells texts apart that share an id."""
    from strata.session import checkpoint_root

    if percent < 80:
        raise ValueError("sketches are sized for a similarity of 80 percent or more")
    checkpoint_root(docs.sparkSession)
    found = _sketches(docs, shingle_words).checkpoint()
    document = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    # documents of a node have the same sketch, so any of them will do
    nodes = found.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min(document).alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    ).select("node", "least.*", "n_shingles", "sketch").checkpoint()
    classes = nodes.select("node", "doc_id", "text_key")
    lists = _inverted_lists(nodes)
    members = lists.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = lists.join(members, "value").checkpoint()
    pairs = _estimated_alike(_pairs_of_short_lists(shared), nodes).checkpoint()
    families = _families(shared).checkpoint()
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(families.select("node")).distinct()
    wanted = nodes.select("node", "doc_id", "text_key").join(involved, "node")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    texts = keyed.join(wanted, ["doc_id", "text_key"]).select("node", "text")
    links = _confirmed(pairs, texts, shingle_words, percent).unionByName(
        _links_in_families(families, texts, shingle_words, percent)
    )
    labels = connected_components(links.toDF("u", "v"))
    labelled = classes.join(labels, "node", "left").select(
        F.col("node").alias("_node"), "doc_id", "text_key", F.coalesce("component", "node").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min(document).alias("least"))
    of_node = labelled.select("_node", "component").join(least, "component").select("_node", "least")
    kept = F.col("doc_id").isNull() | F.col("least").isNull() | (F.struct("doc_id", "text_key") == F.col("least"))
    return found.join(of_node, F.col("node") == F.col("_node"), "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"), kept.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near-duplicates, with all its columns; rows without an id stay.

    Of rows with the same id and text one stays.  Other texts that share an id are documents of their own.
    """
    rows = _grouped(docs, shingle_words, percent).where(F.col("doc_id").isNotNull())
    found = rows.groupBy("doc_id", "text_key").agg(
        F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("copies")
    ).where(~F.col("kept") | (F.col("copies") > 1)).checkpoint()
    packed = docs.select(F.struct("*").alias("row"))  # so that no column of the documents can clash
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    left = packed.join(found, same, "left_anti")
    repeated = found.where("kept").select("doc_id", "text_key")
    if not repeated.isEmpty():  # mostly there are none, and then all texts are joined once only
        left = left.unionByName(packed.join(repeated, same).dropDuplicates(["doc_id", "text_key"]).select("row"))
    return left.select("row.*")


def near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in ``folder``, by shingles of four words."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)
