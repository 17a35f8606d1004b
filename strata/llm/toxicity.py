"""Toxicity classifier learnt from confirmed toxic documents and unlabelled text alone.

Most text carries no label, and absence of a label says nothing.  The non-negative risk estimator of
positive-unlabelled learning (Kiryo et al., 2017) therefore takes the loss of clean text as the loss
of unlabelled text less the share that toxic text has in it, and never below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.quality_classifier import held_out, training_sample
from strata.llm.text import map_texts, word_hashes

#: Letters in lower case; ASCII characters other than letters separate words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
BUCKETS = 1 << 24


def word_buckets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct hash buckets of each text's words."""
    hashes, at = word_hashes([t.translate(_FOLD) for t in texts])
    buckets = (hashes % np.uint64(BUCKETS)).astype(np.int32)
    return [np.unique(buckets[a:b]) for a, b in zip(at[:-1], at[1:])]


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the presence of the words in ``buckets`` (sorted)."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        for i, own in enumerate(word_buckets(texts)):
            at = np.searchsorted(own, self.buckets)
            found = at < len(own)
            found[found] = own[at[found]] == self.buckets[found]
            out[i] += self.weights[found].sum()
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


@dataclass(frozen=True)
class WordPresence:
    """Which texts hold which words: entry i says that text ``texts[i]`` holds word ``words[i]``."""

    texts: np.ndarray
    words: np.ndarray
    n_texts: int
    n_words: int

    def per_text(self, by_word: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, by_word[self.words], self.n_texts)

    def per_word(self, by_text: np.ndarray) -> np.ndarray:
        return np.bincount(self.words, by_text[self.texts], self.n_words)


def fit_non_negative(
    toxic: WordPresence, unlabelled: WordPresence, prior: float, steps: int = 500, rate: float = 0.1, l2: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with Adam.

    ``prior`` is the share of toxic text among all text.  When the estimated loss of clean text falls
    below zero, the step undoes the overfitting instead of following the whole risk.
    """
    theta = np.zeros(toxic.n_words + 1)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def loss_and_slope(x: WordPresence, z: np.ndarray, sign: float) -> tuple[float, np.ndarray]:
        slope = -sign / (1 + np.exp(np.clip(sign * z, -50, 50))) / x.n_texts
        return float(np.logaddexp(0, -sign * z).mean()), np.append(x.per_word(slope), slope.sum())

    for step in range(1, steps + 1):
        toxic_z, all_z = (x.per_text(theta[:-1]) + theta[-1] for x in (toxic, unlabelled))
        _, toxic_up = loss_and_slope(toxic, toxic_z, 1)
        toxic_loss, toxic_down = loss_and_slope(toxic, toxic_z, -1)
        all_loss, all_down = loss_and_slope(unlabelled, all_z, -1)
        clean = all_down - prior * toxic_down
        slope = prior * toxic_up + clean if all_loss >= prior * toxic_loss else -clean
        slope = slope + l2 * np.append(theta[:-1], 0)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def unlabelled_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Ids of the ``max_rows`` documents outside the held-out fifth whose hash is least."""
    ids = docs.where(~held_out(F.col("doc_id"))).select("doc_id", F.lit(0).alias("_label"))
    place, n = F.xxhash64("doc_id", F.lit(1)), ids.count()
    if n > 2 * max_rows:  # hashes are spread evenly: twice the wanted rows reach the sort, however many there are
        ids = ids.where(place < int(2 * max_rows / n * 2**64) - 2**63)
    return ids.orderBy(place).limit(max_rows)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_toxic: int = 5_000, max_unlabelled: int = 15_000, min_z: float = 4.0,
    prior: float | None = None,
) -> ToxicityModel:
    """Fit on bounded samples: confirmed toxic documents, and documents drawn without their labels.

    Every word counts whose presence differs between both samples by at least ``min_z`` standard errors.
    ``prior`` defaults to the share of toxic documents among the labelled ones outside the held-out fifth.
    Without toxic or unlabelled documents every score is the prior, or 0.5 without labels.
    """
    from strata.session import checkpoint_root

    checkpoint_root(docs.sparkSession)
    if prior is None:
        known = labels.where(~held_out(F.col("doc_id"))).agg(F.avg(F.col("toxic").cast("double"))).first()[0]
        prior = 0.5 if known is None else float(np.clip(known, 0.001, 0.999))
    toxic = training_sample(labels.where(F.col("toxic") == 1), "toxic", max_toxic)
    chosen = F.broadcast(toxic.unionByName(unlabelled_sample(docs, max_unlabelled)))
    sample = map_texts(
        docs.select("doc_id", "text").join(chosen, "doc_id"), lambda t: {"words": word_buckets(t)}, "words array<int>",
        keep=("doc_id", "_label"),
    ).checkpoint()
    sizes = {r["_label"]: r["count"] for r in sample.groupBy("_label").count().collect()}
    n_toxic, n_all = sizes.get(1, 0), sizes.get(0, 0)
    flat = ToxicityModel(np.zeros(0, np.int32), np.zeros(0), float(np.log(prior / (1 - prior))))
    if not n_toxic or not n_all:
        return flat
    in_toxic, in_all = F.sum("_label") / n_toxic, F.sum(1 - F.col("_label")) / n_all
    error = F.sqrt((F.col("a") + 1 / n_all) * (1 / n_toxic + 1 / n_all))
    numbered = sample.withColumn("text", F.monotonically_increasing_id())  # before the words get rows of their own
    held = numbered.select("_label", "text", F.explode("words").alias("word"))
    telling = held.groupBy("word").agg(in_toxic.alias("t"), in_all.alias("a")).where(F.abs(F.col("t") - F.col("a")) / error >= min_z)
    found = held.join(telling.select("word"), "word").toArrow()
    label, text, word = (found[c].to_numpy() for c in ("_label", "text", "word"))
    if not len(word):
        return flat
    buckets, column = np.unique(word, return_inverse=True)

    def presence(of: int, n: int) -> WordPresence:  # texts without any of the words have no entry
        own = label == of
        return WordPresence(np.unique(text[own], return_inverse=True)[1], column[own], n, len(buckets))

    weights, bias = fit_non_negative(presence(1, n_toxic), presence(0, n_all), prior)
    return ToxicityModel(buckets.astype(np.int32), weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Score and predicted label of every document; empty and null texts get the score of no words."""

    def compute(texts: list[bytes]) -> dict[str, object]:
        score = model.score(texts)
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_texts(docs, compute, "score double, predicted int")


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Toxicity score of every document in ``folder``, learnt from its confirmed toxic documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )
