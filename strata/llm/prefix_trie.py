"""Merge conversations that begin with the same turns into a trie, and sum up what lies below each node.

A node stands for a sequence of first turns; its members are the conversations that begin with it.  Sums
over subtrees are taken by centroid decomposition, so a trie that is one long chain costs no more steps
than a bushy one.  How many turns lie below a node is known from its members, without a first rollup:
these weights tell where to split.

With N turns, the trie first falls into components of at most sqrt(N) nodes: a node stays with its parent
if both have the same number of whole sqrt(N) turns below them.  Where that number is not 0, a component
is a path, and there are a few times sqrt(N) of them.  They form the upper tree, which is summed first;
then each component is summed with what hangs below it.  Both times a task splits components at their
centroids again and again, and adds the total below a centroid along the way up to the component's top.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.joins import join_unique
from strata.session import checkpoint_root

NODE = ["conv_id", "depth"]
SUMS = ["saved_tokens", "n_leaves"]
#: Conversation ids that are written into one string before they are hashed.
IDS = 4096


def subtree_sums(parents: list[int], weights: list[int], columns: list[list[int]]) -> list[list[int]]:
    """Sum every column over the subtree of every node of a forest; tops have the parent -1.

    ``weights`` are known totals over subtrees that shrink from parent to child.  Each step takes the
    centroid out of a component: the lowest node with more than half of the weight.  What is left below and
    above it has half of the weight at most, so no node is in more than log2(weight) steps.
    """
    children: list[list[int]] = [[] for _ in parents]
    tops = []
    for node, parent in enumerate(parents):
        (children[parent] if parent >= 0 else tops).append(node)
    left = list(weights)
    sums = [[0] * len(parents) for _ in columns]
    while tops:
        top = centroid = tops.pop()
        while (heavy := next((c for c in children[centroid] if 2 * left[c] > left[top]), None)) is not None:
            centroid = heavy
        below = [centroid]
        for node in below:
            below.extend(children[node])
        totals, weight, node = [sum(map(c.__getitem__, below)) for c in columns], left[centroid], centroid
        while True:
            left[node] -= weight
            for own, total in zip(sums, totals):
                own[node] += total
            if node == top:
                break
            node = parents[node]
        tops.extend(children[centroid])
        children[centroid] = []
        if centroid != top:
            children[parents[centroid]].remove(centroid)
            tops.append(top)
    return sums


def _sum_components(nodes: DataFrame, component: str) -> DataFrame:
    """``nodes`` with each of ``SUMS`` summed over the node's subtree within its component.

    ``component`` names a struct column, the component's top; nodes have ``NODE``, ``parent`` and ``weight``.
    """
    schema = nodes.schema

    def summed(table: pa.Table) -> Iterator[pa.RecordBatch]:
        place = {key: i for i, key in enumerate(zip(*(table[c].to_pylist() for c in NODE)))}
        tops, above = table[component].to_pylist(), table["parent"].to_pylist()
        parents = [
            -1 if tuple(top.values()) == key else place[tuple(parent.values())]
            for key, top, parent in zip(place, tops, above)
        ]
        sums = subtree_sums(parents, table["weight"].to_pylist(), [table[c].to_pylist() for c in SUMS])
        for name, values in zip(SUMS, sums):
            table = table.set_column(table.column_names.index(name), name, pa.array(values, pa.int64()))
        yield from table.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:  # components follow one another; the last one may go on in the next batch
            if not batch.num_rows:
                continue
            tops = batch.column(component)
            last, start = tops[batch.num_rows - 1], batch.num_rows - 1
            while start and tops[start - 1] == last:
                start -= 1
            if held and (start or held[-1].column(component)[held[-1].num_rows - 1] != last):
                yield from summed(pa.Table.from_batches([*held, batch.slice(0, start)]))
                held = []
            elif start:
                yield from summed(pa.Table.from_batches([batch.slice(0, start)]))
            held.append(batch.slice(start))
        if held:
            yield from summed(pa.Table.from_batches(held))

    return nodes.repartition(component).sortWithinPartitions(component).mapInArrow(run, schema)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, 0 included, with a 128-bit key of the turns up to there."""
    ids = conversations.select("conv_id").union(turns.select("conv_id")).where("conv_id is not null").distinct()
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("member"), F.lit(1).alias("begun"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    said = said.select(
        "member", "begun", "turn", "role",
        *(F.xxhash64(F.lit(seed), "role", "text").alias(f"h{seed}") for seed in (1, 2)),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    root = ids.select(F.col("conv_id").cast("long").alias("member"), F.lit(0).alias("begun"))
    conversation = Window.partitionBy("member")
    order = conversation.orderBy("begun", "turn", "role", "h1", "h2")
    rows = root.unionByName(said, allowMissingColumns=True).withColumns({
        "depth": F.row_number().over(order).cast("long") - 1, "length": F.count(F.lit(1)).over(conversation) - 1,
    })
    so_far = conversation.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = {
        f"k{s}": F.coalesce(F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("depth", f"h{s}"))).over(so_far), F.lit(0))
        for s in (1, 2)
    }
    return rows.withColumns(keys).select("member", "depth", "length", "k1", "k2", F.coalesce("words", F.lit(0)).alias("words"))


def _components(placed: DataFrame, size: int) -> DataFrame:
    """One row per node: its parent, the top of its component, and the lowest path component it is in or below.

    ``hook`` is the node that the component hangs on.
    """
    order = Window.partitionBy("member").orderBy("depth")
    node, share = F.struct(*NODE), F.floor(F.col("weight") / size)

    def since_split(value: Column) -> Column:
        return F.last(F.when(F.col("split"), F.struct(value.alias("v"))), ignorenulls=True).over(order)["v"]

    rows = placed.withColumns({"parent": F.lag(node).over(order), "share": share})
    rows = rows.withColumn("split", F.coalesce(F.col("share") != F.lag("share").over(order), F.lit(True)))
    rows = rows.withColumns({"top": since_split(node), "hook": since_split(F.col("parent"))})
    rows = rows.withColumn("above", F.lag("top").over(order))
    rows = rows.withColumn("path", F.when(F.col("share") > 0, F.col("top")).otherwise(since_split(F.col("above"))))
    return rows.where(F.col("member") == F.col("conv_id")).select(
        *NODE, "parent", "n_convs", "weight", "top", "hook", "above", "share", "path",
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        (F.col("n_convs") == F.col("ends")).cast("long").alias("n_leaves"),
    )


def _hash_ends(placed: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are written in strings of up to ``IDS`` first; the strings of a node are hashed one after another.
    """
    ends = placed.where("depth = length").groupBy(*NODE, F.floor(F.col("member") / IDS).alias("part"))
    texts = ends.agg(F.concat_ws(",", F.array_sort(F.collect_list("member")).cast("array<string>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if (conv_id, depth) == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (conv_id, depth), hashlib.sha256(ids.encode())
            yield rows_of(done)
        if key:
            yield rows_of([(*key, digest.hexdigest())])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        fields = [("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]
        return pa.RecordBatch.from_pylist([dict(zip((f for f, _ in fields), d)) for d in done], pa.schema(fields))

    ordered = texts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
    return ordered.mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``; other columns are ignored).

    ``conv_id`` is a node's smallest member and names the node together with ``depth``, its number of turns;
    ``parent_conv_id`` is the parent's.  ``n_convs`` counts members, ``n_children`` children and ``n_leaves``
    the childless nodes of the subtree, the node included.  ``saved_tokens`` sums over the subtree the words of
    each node's last turn times its members but one: what storing shared turns once saves.  ``ends_sha256``
    hashes the ids of the members that end there.

    Turns follow ``turn``, nulls first, then role and a hash of the text where it ties; repeated rows are turns
    of their own.  Null roles and texts are empty.  ``conversations`` may name further ids, without any turn:
    they are members of the root only.  Rows without ``conv_id`` belong to no conversation and are left out.
    Without any conversation there is no node.
    """
    checkpoint_root(turns.sparkSession)
    paths = _paths(turns, turns.select("conv_id") if conversations is None else conversations).checkpoint()
    key = ["depth", "k1", "k2"]
    nodes = paths.groupBy(*key).agg(
        F.min("member").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if(F.col("depth") == F.col("length")).alias("ends"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    placed = join_unique(paths, nodes, key).drop("k1", "k2").checkpoint()
    labelled = _components(placed, math.isqrt(paths.count()) + 1).checkpoint()

    sums = [F.sum(c).alias(c) for c in SUMS]
    root = labelled.where("depth = 0").select(*NODE).first() or (None, None)
    upper = labelled.where((F.col("share") > 0) & (F.struct(*NODE) == F.col("top"))).select(
        *NODE, F.col("above").alias("parent"), "weight", "hook", F.col("path").alias("of"),
        F.struct(*(F.lit(v).cast("long").alias(c) for c, v in zip(NODE, root))).alias("tree"),
    )
    upper = upper.join(labelled.groupBy(F.col("path").alias("of")).agg(*sums), "of").drop("of")
    hanging = [labelled.where("share = 0").select("hook", *SUMS), _sum_components(upper, "tree").select("hook", *SUMS)]
    hanging = reduce(DataFrame.unionByName, hanging).where("hook is not null").groupBy("hook").agg(*sums)
    children = labelled.where("parent is not null").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))

    own = labelled.select(*NODE, F.struct(*NODE).alias("node"), "parent", "n_convs", "weight", "top", *SUMS)
    more = hanging.select(F.col("hook").alias("node"), *(F.col(c).alias(f"more_{c}") for c in SUMS))
    full = own.join(more, "node", "left").join(children.withColumnRenamed("parent", "node"), "node", "left")
    full = full.withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in SUMS}).drop("node", *(f"more_{c}" for c in SUMS))
    summed = _sum_components(full, "top").join(_hash_ends(placed), NODE, "left")
    return summed.select(
        "conv_id", "depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
