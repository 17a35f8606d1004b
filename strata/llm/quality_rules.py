"""Rule-based quality filter whose cutoffs follow each language and source.

Fixed rules reject what is never useful.  The others compare a document with its own group: a
mergeable KLL quantile sketch of every measure is built per language and source, and a document is
rejected where it lies far beyond the upper quartile of its group.  The fewer documents a group has,
the more its quartiles lean towards those of its language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import CONTINUATION, SPACES, map_texts, windows, word_hashes

SYMBOLS = b"#*$%&|<>"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

#: Measures that adapt, and the least distance from the upper quartile that counts as far.
MEASURES = {"symbol_share": 0.05, "dup_line_share": 0.25, "repeat_share": 0.2, "word_length": 3.0}


def count_text(text: bytes, hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, code points in them, symbols, repeated lines, and words in repeated 3-word windows."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat = 0
    triples = windows(hashes, 3)
    if len(triples):
        _, where, times = np.unique(triples, return_inverse=True, return_counts=True)
        if len(times) < len(triples):
            again = np.flatnonzero(times[where] > 1)
            covered = np.zeros(len(hashes), bool)
            for i in range(3):
                covered[again + i] = True
            n_repeat = int(covered.sum())
    return (
        len(hashes),
        len(text.translate(None, CONTINUATION + SPACES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat,
    )


def _counts(texts: list[bytes]) -> dict[str, object]:
    hashes, at = word_hashes(texts)
    rows = [count_text(t, hashes[at[i] : at[i + 1]]) for i, t in enumerate(texts)]
    names = [f.split()[0] for f in COUNTS.split(",")]
    made = dict(zip(names, zip(*rows) if rows else [[]] * len(names)))
    return made | {"n_lines": [t.count(b"\n") + 1 for t in texts]}


def document_counts(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every document, with its language and source."""
    return map_texts(docs, _counts, COUNTS + ", n_lines long", keep=("doc_id", "lang", "source"))


def _measures() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def group_cutoffs(counts: DataFrame, language_weight: int = 20, spread: float = 3.0) -> DataFrame:
    """Upper cutoff of every measure per language and source.

    A cutoff is the upper quartile plus ``spread`` times the larger of the interquartile range and
    the measure's least distance divided by ``spread``.  Quartiles are averages of those of the group
    and of its whole language, which counts as much as ``language_weight`` documents of the group.
    """
    sketches = counts.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.kll_sketch_agg_double(m.cast("double")).alias(name) for name, m in _measures().items()),
    ).checkpoint()
    merged = sketches.groupBy(F.col("lang").alias("_lang")).agg(
        *(F.kll_merge_agg_double(name).alias(f"_{name}") for name in MEASURES)
    )
    both = sketches.join(merged, F.col("lang").eqNullSafe(F.col("_lang")))

    def cutoff(name: str, floor: float) -> Column:
        def quantile(q: float) -> Column:
            own, whole = (F.kll_sketch_get_quantile_double(F.col(c), F.lit(q)) for c in (name, f"_{name}"))
            return (F.col("n") * own + language_weight * whole) / (F.col("n") + language_weight)

        low, high = quantile(0.25), quantile(0.75)
        return (high + F.greatest(spread * (high - low), F.lit(floor))).alias(f"max_{name}")

    return both.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(cutoff(*m) for m in MEASURES.items())
    )


def apply_quality_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Judge every document: its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks documents of fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated 3-word windows, empty and null texts included.
    The rest are kept unless a measure exceeds the cutoff of their language and source, which all
    documents that pass the fixed rules set together.  Null languages and sources are groups too.
    """
    from strata.session import checkpoint_root

    checkpoint_root(docs.sparkSession)
    counts = document_counts(docs).withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    ).checkpoint()
    cutoffs = group_cutoffs(counts.where(~F.col("base_failed")))
    within = F.lit(True)
    for name, measure in _measures().items():
        within = within & (measure <= F.col(f"max_{name}"))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return counts.join(cutoffs, same_group, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
    )


def quality_rules(spark, folder: str) -> DataFrame:
    """Quality verdict of every document in ``folder``."""
    return apply_quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
