"""Document fingerprints by winnowing, in SQL functions only.

A word of up to eight characters is a token.  In a longer run without white space every eight
characters in a row are one, from each character on, so that a passage has the same tokens wherever it
stands in a text of a language written without spaces.  Every run of ``GRAM`` tokens is hashed, and of every ``WINDOW``
consecutive hashes the least is kept with its position, the rightmost of equal ones.  Two texts that
share ``GRAM + WINDOW - 1`` tokens in a row therefore share a fingerprint, wherever the run begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import let

GRAM, WINDOW = 4, 16
_CHAR = r"[^\x20\x09-\x0D]"
#: Looks at up to eight characters, then passes them all if the run ends there, else only the first.
TOKEN = rf"(?=({_CHAR}{{1,8}})){_CHAR}(?:{_CHAR}{{0,7}}+(?!{_CHAR}))?"
_HASH_BITS, _LAST = -(1 << 32), (1 << 31) - 1


def winnow(text: Column) -> Column:
    """Kept hashes and their token positions, packed into one long each, in order of position.

    A text of fewer than ``GRAM`` tokens has one hash of all of them; null and white-space texts have
    none.  Hashes fill the upper half and positions, counted backwards, the lower half, so that the
    least number is the rightmost of the least hashes.
    """

    def grams(tokens: Column) -> Column:
        def pack(token: Column, i: Column) -> Column:
            run = F.xxhash64(token, *(F.get(tokens, i + n) for n in range(1, GRAM)))
            return run.bitwiseAND(F.lit(_HASH_BITS)).bitwiseOR((F.lit(_LAST) - i).cast("long"))

        return F.slice(F.transform(tokens, pack), F.lit(1), F.greatest(F.size(tokens) - (GRAM - 1), F.lit(1)))

    def least_of_four(values: Column, step: int) -> Column:
        return F.transform(values, lambda x, i: F.least(x, *(F.get(values, i + n * step) for n in range(1, 4))))

    def minima(values: Column) -> Column:
        of_window = let(least_of_four(values, 1), lambda fours: least_of_four(fours, 4))
        return F.array_distinct(F.slice(of_window, F.lit(1), F.greatest(F.size(values) - (WINDOW - 1), F.lit(1))))

    return let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(1)), lambda t: let(grams(t), minima))


def hashes(packed: Column) -> Column:
    """The distinct 32-bit hashes of packed fingerprints."""
    return F.array_distinct(F.transform(packed, lambda x: F.shiftright(x, 32).cast("int")))


def positions(packed: Column) -> Column:
    """Hash and token position of every packed fingerprint."""
    return F.transform(packed, lambda x: F.struct(
        F.shiftright(x, 32).cast("int").alias("hash"), (F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST))).cast("int").alias("position")
    ))


def as_text(packed: Column) -> Column:
    """Fingerprints as a string: their hashes in hexadecimal, in the order of the text."""
    return F.array_join(F.transform(packed, lambda x: F.hex(F.shiftrightunsigned(x, 32))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all hashes of two arrays; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b)
    return F.when(every == 0, F.lit(1.0)).otherwise(let(common, lambda n: n / (every - n)))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the fingerprints of its text: an array of hash and token position."""
    return docs.select("doc_id", positions(winnow(F.col("text"))).alias("fingerprints"))
