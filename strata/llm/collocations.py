"""Mine phrases whose parts occur together more often than apart.

Phrases are counted in weighted acyclic automata.  Arcs carry a language first and then words; the weight of
an arc counts the occurrences of the phrase that leads over it, so all phrases that begin alike share their
first arcs.  A task builds one automaton from every few MB of text and cuts it by ranges of phrases in
alphabetical order.  All cuts of a range meet in one task, which unites them and adds up their weights.
Ranges follow a sample of the text, so a frequent first word spreads over many of them.  The counts of a
phrase's parts are then looked up among the united ones.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.joins import join_unique
from strata.llm.text import parts_of, texts_of
from strata.session import checkpoint_root

UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(UPPER + BREAKS + b"\t", LOWER + b"\n" * len(BREAKS) + b" ")
#: Sampled phrases for every range.
PICKS = 24


@dataclass
class CountAutomaton:
    """``arcs[i]`` holds the arcs of level i, sorted, as ``source state * len(words) + label``.

    An arc's place in its level is the state it leads to.  ``words`` are sorted too.
    """

    words: pa.Array
    arcs: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def build(cls, langs: list[bytes], texts: list[bytes], max_words: int) -> CountAutomaton:
        """Count all phrases of up to ``max_words`` words; ``texts`` are in lower case with ``\\n`` between pieces."""
        spaced = pa.array([t.replace(b"\n", b" \n ") + b" \n" for t in texts], pa.large_binary())
        split = pc.split_pattern(spaced, pattern=b" ")
        of_text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        tokens = split.flatten()
        full = pc.greater(pc.binary_length(tokens), 0)
        tokens, of_text = tokens.filter(full), of_text[full.to_numpy(zero_copy_only=False)]
        coded = pa.concat_arrays([tokens, pa.array(langs, pa.large_binary())]).dictionary_encode()
        order = pc.sort_indices(coded.dictionary)
        rank = np.empty(len(order), np.int64)
        rank[order.to_numpy()] = np.arange(len(order))
        ids = rank[coded.indices.to_numpy()]
        words = coded.dictionary.take(order)
        end = pc.index(words, pa.scalar(b"\n", pa.large_binary())).as_py()
        inside = np.append(ids[: len(tokens)] != end, False)

        start = np.flatnonzero(inside)
        keys, arcs, weights = ids[len(tokens) :][of_text[start]], [], []
        for level in range(max_words + 1):
            if level:
                on = inside[np.minimum(start + level - 1, len(tokens))]
                start, state = start[on], state[on]
                keys = state * len(words) + ids[start + level - 1]
            found, state, counts = np.unique(keys, return_inverse=True, return_counts=True)
            arcs.append(found)
            weights.append(counts)
        return cls(words, arcs, weights)

    def before(self, phrase: tuple[bytes, ...], words: list[bytes]) -> list[int]:
        """How many arcs of every level lead to phrases that come before ``phrase``; ``words`` as a list."""
        at, state, on_path = [], 0, True
        for level, arcs in enumerate(self.arcs):
            if on_path and level < len(phrase):
                label = bisect_left(words, phrase[level])
                key = state * len(words) + label
                state = int(np.searchsorted(arcs, key))
                on_path = label < len(words) and words[label] == phrase[level] and state < len(arcs) and arcs[state] == key
                at.append(state + (on_path and level + 1 < len(phrase)))
            else:
                state = int(np.searchsorted(arcs, state * len(words)))
                at.append(state)
        return at

    def between(self, low: list[int], high: list[int]) -> bytes | None:
        """The phrases between two places of :meth:`before`: their words, and per level labels and weights."""
        labels, sizes = [], []
        for level, (a, b) in enumerate(zip(low, high)):
            state = np.arange(a, b)
            for up in range(level, -1, -1):
                state, label = np.divmod(self.arcs[up][state], len(self.words))
                labels.append(label)
            sizes.append(b - a)
        if not sum(sizes):
            return None
        used, local = np.unique(np.concatenate(labels), return_inverse=True)
        weights = np.concatenate([w[a:b] for w, a, b in zip(self.weights, low, high)])
        return pickle.dumps((self.words.take(pa.array(used)), local.astype(np.int32), weights.astype(np.int32), sizes))


def unite(cuts: Iterable[bytes], least: int) -> Iterator[pa.RecordBatch]:
    """Phrases that weigh ``least`` or more over all cuts of one range: ``lang, phrase, n_words, f``."""
    loaded = [pickle.loads(c) for c in cuts]
    if not loaded:
        return
    coded = pa.concat_arrays([words for words, *_ in loaded]).dictionary_encode()
    offsets = np.cumsum([0, *(len(words) for words, *_ in loaded)])
    ids = coded.indices.to_numpy()
    for level in range(len(loaded[0][3])):
        columns: list[list[np.ndarray]] = [[] for _ in range(level + 2)]
        for (_, local, weights, sizes), offset in zip(loaded, offsets):
            n, at = sizes[level], sum(s * (i + 1) for i, s in enumerate(sizes[:level]))
            for up in range(level + 1):  # the last label comes first
                columns[level - up].append(ids[offset + local[at + up * n : at + (up + 1) * n]])
            columns[-1].append(weights[sum(sizes[:level]) :][:n])
        names = [str(i) for i in range(level + 1)]
        table = pa.table([np.concatenate(c) for c in columns], names=[*names, "f"])
        table = table.group_by(names, use_threads=False).aggregate([("f", "sum")])
        table = table.filter(pc.greater_equal(table["f_sum"], least)).combine_chunks()
        lang, *words = (coded.dictionary.take(table[c]).cast(pa.large_string()) for c in names)
        phrase = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())) if words else pa.array([""] * len(table))
        for batch in pa.table({
            "lang": lang.cast(pa.string()), "phrase": phrase.cast(pa.string()),
            "n_words": pa.array(np.full(len(table), level, np.int32)), "f": table["f_sum"].cast(pa.int64()),
        }).to_batches():
            yield batch


def _picked(docs: DataFrame, gap: int) -> DataFrame:
    """The phrase after every ``gap`` bytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = gap // 2
        for batch in batches:
            for part in parts_of(batch, "text"):
                found = []
                for lang, text in zip(texts_of(part, "lang"), texts_of(part, "text")):
                    while left < len(text):
                        words = text[left : left + 256].translate(_PLAIN).split(b"\n")[0].split(b" ")[1:]
                        found.append([lang, *filter(None, words)][:4])
                        left += gap
                    left -= len(text)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.binary()))], names=["phrase"])

    return docs.mapInArrow(run, "phrase array<binary>")


def _lots(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """Languages and plain texts of about ``size`` bytes together; longer texts are cut between pieces."""
    langs, texts, held = [], [], 0
    for batch in batches:
        for part in parts_of(batch, "text"):
            for lang, text in zip(texts_of(part, "lang"), texts_of(part, "text")):
                text, at = text.translate(_PLAIN), 0
                while at < len(text):
                    end = len(text) if len(text) - at <= size else text.find(b"\n", at + size) + 1 or len(text)
                    langs.append(lang)
                    texts.append(text[at:end])
                    held, at = held + end - at, end
                    if held >= size:
                        yield langs, texts
                        langs, texts, held = [], [], 0
    if texts:
        yield langs, texts


def count_phrases(docs: DataFrame, max_words: int, least: int, *, range_bytes: int = 1 << 22, lot_bytes: int = 1 << 22) -> DataFrame:
    """``lang, phrase, n_words, f``: phrases of up to ``max_words`` words that occur ``least`` times or more.

    The phrase of no words counts all words of a language.  ``range_bytes`` of text make one range, whose
    phrases one task holds at a time; the driver holds some ``PICKS`` sampled phrases for each.
    """
    picks = sorted(tuple(r["phrase"]) for r in _picked(docs, max(1, range_bytes // PICKS)).collect())
    shared = docs.sparkSession.sparkContext.broadcast(sorted({tuple(map(bytes, p)) for p in picks[PICKS::PICKS]}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _lots(batches, lot_bytes):
            automaton = CountAutomaton.build(langs, texts, max_words)
            words = automaton.words.to_pylist()
            places = [[0] * (max_words + 1), *(automaton.before(p, words) for p in shared.value), [len(a) for a in automaton.arcs]]
            for i, (low, high) in enumerate(zip(places[:-1], places[1:])):
                if part := automaton.between(low, high):
                    yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([part], pa.binary())], names=["range", "cut"])
            del automaton, words, places
            pa.default_memory_pool().release_unused()

    def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return unite((part.as_py() for batch in batches for part in batch.column("cut")), least)

    # one range for each task: by hash, several would meet in some tasks
    ranged = docs.mapInArrow(cut, "range int, cut binary").repartitionById(len(shared.value) + 1, "range")
    return ranged.mapInArrow(united, "lang string, phrase string, n_words int, f long")


def _subphrases(phrases: DataFrame, sizes: Column) -> DataFrame:
    """Every phrase once for each run of ``sizes`` of its words, as ``part``; at is the run's first word."""
    words = F.split("phrase", " ")
    size = phrases.withColumn("size", F.explode(sizes))
    placed = size.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)))
    return placed.withColumn("part", F.array_join(F.slice(words, F.col("at"), F.col("size")), " "))


def mine_collocations(
    docs: DataFrame, *, max_words: int = 3, min_count: int = 10, top: int = 2000, covered_percent: int = 50, **sizes: int
) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are put in lower case (A-Z) and split into pieces at ``.,;:!?`` and line ends, and those into words at
    spaces and tabs.  A phrase has 2 to ``max_words`` words of one piece and occurs ``min_count`` times (``a``) or
    more.  Cut in two parts that occur ``l`` and ``r`` times, it scores ``floor(1000000 * a * a / (l * r))``; the
    cut with the lowest score counts, the first of several.  A phrase goes if it is part of a longer one with
    ``covered_percent`` percent of its occurrences.  ``n`` counts the words of the language.

    Null texts are empty and a null language is ``und``; repeated rows count each time, other columns are
    ignored, and an empty table gives no phrase.  ``sizes`` go to :func:`count_phrases`.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = count_phrases(rows, max_words, min_count, **sizes).checkpoint()
    phrases = counted.where("n_words > 1").withColumnRenamed("f", "a")

    parts = _subphrases(phrases, F.sequence(F.lit(1), F.col("n_words") - 1))
    parts = parts.where((F.col("at") == 1) | (F.col("at") + F.col("size") > F.col("n_words")))
    cut = F.when(F.col("at") == 1, F.col("size")).otherwise(F.col("at") - 1)
    parts = parts.select("lang", "phrase", "n_words", "a", "part", cut.alias("k"), (F.col("at") == 1).alias("first")).checkpoint()
    found = join_unique(parts, counted.select("lang", F.col("phrase").alias("part"), "f"), ["lang", "part"])
    cuts = found.groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("first"), F.col("f"))).alias("l"), F.max(F.when(~F.col("first"), F.col("f"))).alias("r")
    )
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    score = F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * (exact["a"] * exact["a"]), exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))

    longer = _subphrases(phrases.where("n_words > 2"), F.sequence(F.lit(2), F.col("n_words") - 1))
    longer = longer.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("covered"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("covered") < covered_percent * F.col("a"), F.lit(True))
    ).select("lang", "phrase", "a", "best.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))  # the best of every share first, as a language may be large
    for group in (["lang", share], ["lang"]):
        left = left.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    n = counted.where("n_words = 0").select("lang", F.col("f").alias("n"))
    return left.join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark, folder: str) -> DataFrame:
    """The 2000 best phrases of every language in the documents in ``folder``."""
    return mine_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
