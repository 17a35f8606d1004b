"""Quality classifier: histogram gradient-boosted trees over statistics of a document's text.

Trees are fitted on a bounded sample of labelled documents.  They are complete and flattened into
three arrays, so that a batch of documents walks down all trees with a few numpy operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.quality_rules import count_text
from strata.llm.text import CONTINUATION, filter_texts, map_texts, word_hashes

_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_CLASSES = {"upper": _UPPER, "digits": _DIGITS, "stops": b".,;:", "bangs": b"!?", "bars": b"|", "symbols": b"#*$%&<>"}


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of statistics per text: length, shares of character classes, repetition."""
    hashes, at = word_hashes(texts)
    rows = []
    for i, text in enumerate(texts):
        own = hashes[at[i] : at[i + 1]]
        n_words, word_chars, _, n_dup, n_repeat = count_text(text, own)
        words, chars, lines = max(1, n_words), max(1, word_chars), text.count(b"\n") + 1
        again = int((own[1:] == own[:-1]).sum())
        rows.append([
            np.log1p(n_words), word_chars / words, n_words / lines, n_dup / lines, n_repeat / words, again / words,
            len(np.unique(own)) / words, (len(text) - len(text.translate(None, CONTINUATION))) / chars,
            *((len(text) - len(text.translate(None, c))) / chars for c in _CLASSES.values()),
        ])
    return np.array(rows, dtype=np.float64).reshape(len(texts), 8 + len(_CLASSES))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth; node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, l2: float = 5.0
) -> BoostedTrees:
    """Boost logistic loss; every split is chosen from histograms of gradients over quantile bins.

    Without rows all scores are 0.5; with labels of one kind they are near that label.
    """
    p = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(p / (1 - p))), 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, feature, threshold, leaf)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    codes = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)])
    total, rows = np.full(len(y), base), np.arange(len(y))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = p - y, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            wide = 2**level
            sums = np.stack([
                [np.bincount(node * bins + code, w, wide * bins).reshape(wide, bins) for w in (gradient, weight)]
                for code in codes
            ]).cumsum(axis=3)
            g, h = sums[:, 0], sums[:, 1]
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            gain[(h < 1) | (h_all - h < 1)] = 0
            for f, e in enumerate(edges):
                gain[f, :, len(e) :] = 0
            flat = gain.transpose(1, 0, 2).reshape(wide, -1)
            best = flat.argmax(axis=1)
            f, b = best // bins, best % bins
            split = flat[np.arange(wide), best] > 1e-9
            here = wide - 1 + np.arange(wide)
            feature[t, here] = f
            threshold[t, here] = [edges[i][j] if ok else np.inf for i, j, ok in zip(f, b, split)]
            node = 2 * node + ((codes[f[node], rows] > b[node]) & split[node])
        grad, hess = (np.bincount(node, w, inner + 1) for w in (gradient, weight))
        leaf[t] = -rate * grad / (hess + l2)
        total += leaf[t][node]
    return BoostedTrees(base, feature, threshold, leaf)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, that no model learns labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def training_sample(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled ids outside the held-out fifth, in the order of a hash."""
    return (
        labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "_label").limit(max_rows)
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Trees fitted on at most ``max_rows`` labelled documents; their statistics fit the driver."""
    chosen = F.broadcast(training_sample(labels, "quality", max_rows))
    rows = map_texts(
        docs.select("doc_id", "text").join(chosen, "doc_id"), lambda t: {"x": list(text_features(t))}, "x array<double>",
        keep=("doc_id", "_label"),
    ).select("_label", "x").limit(max_rows).toPandas()
    width = 8 + len(_CLASSES)
    return fit_trees(np.array(rows["x"].tolist(), float).reshape(-1, width), rows["_label"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees, threshold: float = 0.3) -> DataFrame:
    """Score and predicted label of every document, empty and null texts included."""

    def compute(texts: list[bytes]) -> dict[str, object]:
        score = model.score(text_features(texts))
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_texts(docs, compute, "score double, predicted int")


def keep_good(docs: DataFrame, model: BoostedTrees, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that the model does not reject."""
    return filter_texts(docs, lambda texts: model.score(text_features(texts)) >= threshold)


def quality_scores(spark, folder: str) -> DataFrame:
    """Quality score of every document in ``folder``, learnt from its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )
