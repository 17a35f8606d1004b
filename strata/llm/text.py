"""Run bytes and numpy code over the whole text of every document, batch by batch, inside tasks.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, which is also what ``bytes.split()`` yields; Unicode spaces belong to words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SLICE_BYTES = 1 << 20
Columns = dict[str, object]


def slices(lengths: list[int], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` bytes together; a longer text goes alone."""
    start = size = 0
    for i, length in enumerate(lengths):
        if size and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(lengths):
        yield start, len(lengths)


def map_texts(
    docs: DataFrame, compute: Callable[[list[bytes]], Columns], fields: str, *, keep: tuple[str, ...] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """One row per document: the ``keep`` columns and what ``compute`` makes of the texts.

    ``compute`` gets UTF-8 texts (null ones as empty) a few MB at a time and returns a column of the
    same length for every one of ``fields`` (a DDL string).
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    kept = [docs.schema[c] for c in keep]
    schema = T.StructType(kept + T.StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)
    added = [f.name for f in schema][len(keep):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, text):
                made = compute(texts_of(part, text))
                columns = [part.column(c).cast(arrow.field(c).type) for c in keep]
                columns += [pa.array(made[c], type=arrow.field(c).type) for c in added]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(*keep, text).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[list[bytes]], np.ndarray], *, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text ``keep`` answers with true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, text):
                yield part.filter(pa.array(np.asarray(keep(texts_of(part, text)), dtype=bool)))

    return docs.mapInArrow(run, docs.schema)


def parts_of(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in parts of few bytes of text, so that little of it is in Python objects at a time."""
    for a, b in slices(pc.binary_length(batch.column(text)).fill_null(0).to_pylist()):
        yield batch.slice(a, b - a)


def texts_of(batch: pa.RecordBatch, name: str) -> list[bytes]:
    column = batch.column(name)
    binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(binary).fill_null(b"").to_pylist()


def code_points(text: bytes) -> int:
    return len(text.translate(None, CONTINUATION))


_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def up_to(base: np.uint64) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return up_to(_BASE), up_to(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.concatenate(([False], ~_IS_SPACE[raw], [False]))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    up, down = _powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)])))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words begin and end in them."""
    hashes, counts = [np.zeros(0, np.uint64)], [0]
    for a, b in slices([len(t) for t in texts]):
        data = b"\n".join(texts[a:b])
        if len(data) <= 2 * SLICE_BYTES:
            found, starts = _hash_words(data)
            edges = np.cumsum([0, *(len(t) + 1 for t in texts[a:b])])
            counts += np.diff(np.searchsorted(starts, edges)).tolist()
            hashes.append(found)
        else:  # one very long text: in pieces that end at white space
            start, n = 0, 0
            while start < len(data):
                end = min(len(data), start + SLICE_BYTES)
                while end < len(data) and data[end] not in SPACES:
                    end += 1
                found, _ = _hash_words(data[start:end])
                hashes.append(found)
                start, n = end, n + len(found)
            counts.append(n)
    return np.concatenate(hashes), np.cumsum(counts)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(3) + hashes[i : i + n] + np.uint64(i))
    return out
