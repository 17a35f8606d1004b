"""Encode documents with a SentencePiece BPE vocabulary, and decode them, a batch at a time.

The distinct words of a batch are joined to one text and its suffixes sorted, so that a binary search
finds all occurrences of every vocabulary piece at once.  The occurrences are edges between positions;
sorted by where they end, they are relaxed from left to right: the piece that ends at a position is the
one whose start was reached by a piece that byte-pair merging would leave beside it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import map_texts, slices

SPACE = "▁".encode()
_UNITS = re.compile(rb" ( *[^ ]+| *\Z)")
_NONE, _START = -1, -2
#: Bytes of new words that are matched at a time; matching needs several hundred times as many.
LEARNT_BYTES = 1 << 17


@dataclass
class Vocabulary:
    """Pieces of a BPE model with byte fallback, and which of them merging would leave side by side."""

    pieces: list[bytes]
    ranks: np.ndarray
    byte_ids: np.ndarray
    known_pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    known_fit: np.ndarray = field(default_factory=lambda: np.zeros(0, bool))
    words: dict[bytes, int] = field(default_factory=dict)
    tokens: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    ends: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a ``.model`` file on the driver; tasks get the pieces, not the path."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in range(n)]
        pieces = [model.id_to_piece(i).encode() if plain[i] else b"" for i in range(n)]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        ranks = np.array([-model.get_score(i) if plain[i] else np.inf for i in range(n)])
        return cls(pieces, ranks, byte_ids)

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "ranks": self.ranks, "byte_ids": self.byte_ids}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def prepare(self) -> None:
        """Derive the tables that matching and relaxing use; once per worker."""
        if hasattr(self, "ids"):
            return
        self.ids = {p: i for i, p in enumerate(self.pieces) if p}
        self.lengths = np.array([len(p) for p in self.pieces], np.int64)
        self.parts = [_eights([p[at : at + 8] for p in self.pieces]) for at in range(0, int(self.lengths.max()), 8)]
        merges, self.left, self.right = {}, np.full(len(self.pieces), _NONE), np.full(len(self.pieces), _NONE)
        self.usable = np.zeros(len(self.pieces), bool)
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    merges[a * len(self.pieces) + b] = self.ranks[i]
            parts = self._merge(piece)
            self.usable[i] = len(parts) == 1
            if len(parts) == 1 and parts[0][1] is not None:
                self.left[i], self.right[i] = parts[0][1]
        self.merge_keys = np.array(sorted(merges), np.int64)
        self.merge_ranks = np.array([merges[k] for k in self.merge_keys.tolist()])

    def _merge(self, piece: bytes) -> list[tuple[bytes, tuple[int, int] | None]]:
        """Plain byte-pair merging of one vocabulary piece, with the last two parts of each result."""
        parts = [(c.encode(), None) for c in piece.decode()]
        while len(parts) > 1:
            best, at = np.inf, -1
            for i in range(len(parts) - 1):
                rank = self.ranks[self.ids[both]] if (both := parts[i][0] + parts[i + 1][0]) in self.ids else np.inf
                if rank < best:
                    best, at = rank, i
            if at < 0:
                break
            a, b = parts[at][0], parts[at + 1][0]
            parts[at : at + 2] = [(a + b, (self.ids.get(a, _NONE), self.ids.get(b, _NONE)))]
        return parts

    def fits(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves the pieces ``first`` and ``second`` side by side."""
        keys = first.astype(np.int64) * len(self.pieces) + second
        wanted, where = np.unique(keys, return_inverse=True)
        new = wanted[~_member(self.known_pairs, wanted)]
        if len(new):
            at = np.searchsorted(self.known_pairs, new)
            self.known_fit = np.insert(self.known_fit, at, self._fits(new // len(self.pieces), new % len(self.pieces)))
            self.known_pairs = np.insert(self.known_pairs, at, new)
        return self.known_fit[np.searchsorted(self.known_pairs, wanted)][where]

    def _fits(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """No two parts that ever met at the border had a merge due before both were merged away."""
        fit = np.ones(len(first), bool)
        a, a_end = first, np.full(len(first), np.inf)
        while (a >= 0).any():
            b, b_end = second, np.full(len(first), np.inf)
            while (b >= 0).any():
                both = (a >= 0) & (b >= 0)
                keys = np.where(both, a * len(self.pieces) + b, -1)
                at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
                rank = np.where(self.merge_keys[at] == keys, self.merge_ranks[at], np.inf)
                fit &= ~(both & (rank < a_end) & (rank <= b_end) & (rank < np.inf))
                b_end, b = np.where(b >= 0, self.ranks[b], b_end), np.where(b >= 0, self.left[b], _NONE)
            a_end, a = np.where(a >= 0, self.ranks[a], a_end), np.where(a >= 0, self.right[a], _NONE)
        return fit


def _member(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(wanted), bool)
    return known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted


def _eights(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Up to eight bytes of every part as one big-endian number, and a mask of the bytes it has."""
    heads = [int.from_bytes(p.ljust(8, b"\0"), "big") for p in pieces]
    masks = [(1 << 64) - (1 << (64 - 8 * len(p))) for p in pieces]
    return np.array(heads, np.uint64), np.array(masks, np.uint64)


def _occurrences(vocabulary: Vocabulary, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and piece of every occurrence of a usable piece in ``data``."""
    raw = np.frombuffer(data + b"\xff" * 64, np.uint8)
    eight = np.zeros(len(data) + 56, np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | raw[i : i + len(eight)]
    characters = np.flatnonzero((raw[: len(data)] & 0xC0) != 0x80)
    order = characters[np.argsort(eight[characters])]
    suffixes = eight[order]
    ids = np.flatnonzero(vocabulary.usable)
    heads, masks = (part[ids] for part in vocabulary.parts[0])
    low = np.searchsorted(suffixes, heads, side="left")
    high = np.searchsorted(suffixes, heads | ~masks, side="right")
    count = high - low
    piece = np.repeat(ids, count)
    start = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
    for i, (tails, masks) in enumerate(vocabulary.parts[1:], 1):  # longer pieces: compare what follows
        long = np.flatnonzero(vocabulary.lengths[piece] > 8 * i)
        same = (eight[start[long] + 8 * i] & masks[piece[long]]) == tails[piece[long]]
        keep = np.ones(len(piece), bool)
        keep[long[~same]] = False
        start, piece = start[keep], piece[keep]
    return start, piece


def encode_words(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words one after another, and how many each word has.

    A word must hold no space after its first character.
    """
    vocabulary.prepare()
    data = b"\xff".join(words) + b"\xff"
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = ends - np.array([len(w) for w in words])
    start, piece = _occurrences(vocabulary, data)
    raw = np.frombuffer(data, np.uint8)
    characters = np.flatnonzero(((raw & 0xC0) != 0x80) & (raw != 0xFF))
    covered = np.zeros(len(data), bool)
    width = np.diff(np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(data)))
    width_at = np.zeros(len(data), np.int64)
    width_at[np.flatnonzero((raw & 0xC0) != 0x80)] = width
    single = vocabulary.lengths[piece] == width_at[start]
    covered[start[single]] = True
    unknown = characters[~covered[characters]]  # written as bytes, which never merge
    start = np.concatenate((start, unknown))
    stop = np.concatenate((start[: len(piece)] + vocabulary.lengths[piece], unknown + width_at[unknown]))
    piece = np.concatenate((piece, np.full(len(unknown), _START)))

    word = np.searchsorted(ends, start, side="right")
    depth = stop - begins[word]
    order = np.argsort(depth, kind="stable")
    start, stop, piece, depth = start[order], stop[order], piece[order], depth[order]
    steps = np.flatnonzero(np.diff(depth, prepend=-1, append=depth[-1] + 1 if len(depth) else 0))
    token, back = np.full(len(data) + 1, _NONE), np.zeros(len(data) + 1, np.int64)
    first = np.zeros(len(data) + 1, bool)
    first[begins] = True
    for a, b in zip(steps[:-1], steps[1:]):
        s, e, p = start[a:b], stop[a:b], piece[a:b]
        before = np.where(first[s], _START, token[s])
        fit = before != _NONE
        check = fit & (before >= 0) & (p >= 0)
        fit[check] = vocabulary.fits(before[check], p[check])
        token[e[fit]], back[e[fit]] = p[fit], s[fit]

    chosen = np.full(len(data), _NONE)
    active, at = np.flatnonzero(ends > begins), ends.copy()
    while len(active):
        here = at[active]
        chosen[back[here]] = token[here]
        at[active] = back[here]
        active = active[at[active] > begins[active]]
    places = np.flatnonzero(chosen != _NONE)
    tokens, length = chosen[places], np.where(chosen[places] == _START, width_at[places], 1)
    out = np.repeat(tokens, length)
    raw_at = np.arange(len(out)) - np.repeat(np.cumsum(length) - length, length) + np.repeat(places, length)
    out = np.where(out == _START, vocabulary.byte_ids[raw[raw_at]], out).astype(np.int32)
    return out, np.diff(np.searchsorted(raw_at, np.append(begins, len(data))))


def _spaces(vocabulary: Vocabulary, n: int) -> list[int]:
    """A run of spaces is merged from the left into the longest pieces there are."""
    out = []
    while n:
        size = next(k for k in range(min(n, 64), 0, -1) if SPACE * k in vocabulary.ids)
        out.append(vocabulary.ids[SPACE * size])
        n -= size
    return out


def _learn(vocabulary: Vocabulary, units: list[bytes]) -> None:
    """Remember the token ids of units: words, and words or text ends after additional spaces."""
    plain = [u for u in units if u[:1] != b" "]
    spaced = [u for u in units if u[:1] == b" "]
    words = plain + [u.lstrip(b" ") for u in spaced]
    tokens, counts = encode_words(vocabulary, [SPACE + w for w in words])
    cut = int(counts[: len(plain)].sum())
    parts, sizes, at = [tokens[:cut]], [counts[: len(plain)]], cut
    for unit, word, count in zip(spaced, words[len(plain) :], counts[len(plain) :]):
        own, extra = tokens[at : at + count], len(unit) - len(word)
        joins = int(own[0] == vocabulary.ids[SPACE])
        parts.append(np.concatenate((_spaces(vocabulary, extra + joins), own[joins:])).astype(np.int32))
        sizes.append([len(parts[-1])])
        at += count
    first = len(vocabulary.words)
    vocabulary.words.update(zip(plain + spaced, range(first, first + len(units))))
    vocabulary.tokens = np.concatenate((vocabulary.tokens, *parts))
    vocabulary.ends = np.concatenate((vocabulary.ends, vocabulary.ends[-1] + np.cumsum(np.concatenate(sizes))))


def encode_texts(vocabulary: Vocabulary, texts: list[bytes], max_words: int = 1 << 18) -> list[np.ndarray]:
    """Token ids of every text; an empty text has none.

    Words stay known from batch to batch until there are ``max_words``; then learning starts anew.
    """
    vocabulary.prepare()
    units = [_UNITS.findall(b" " + t.replace(SPACE, b" ")) if t else [] for t in texts]
    every = [u for own in units for u in own]
    if len(vocabulary.words) > max_words:
        vocabulary.words, vocabulary.tokens, vocabulary.ends = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)
    new = sorted(set(every) - vocabulary.words.keys(), key=len)
    for a, b in slices([len(u) for u in new], LEARNT_BYTES):
        _learn(vocabulary, new[a:b])
    at = np.fromiter(map(vocabulary.words.__getitem__, every), np.int64, len(every))
    starts, counts = vocabulary.ends[at], vocabulary.ends[at + 1] - vocabulary.ends[at]
    done = np.append(0, np.cumsum(counts))
    ids = vocabulary.tokens[np.arange(done[-1]) + np.repeat(starts - done[:-1], counts)]
    cuts = done[np.append(0, np.cumsum([len(own) for own in units]))]
    return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    """The text that the token ids stand for."""
    if not hasattr(vocabulary, "plain"):
        vocabulary.plain = [p.replace(SPACE, b" ") for p in vocabulary.pieces]
        for byte, i in enumerate(vocabulary.byte_ids.tolist()):
            vocabulary.plain[i] = bytes([byte])
    plain = vocabulary.plain
    return b"".join([plain[i] for i in ids.tolist()])[1:]


def encode_documents(docs: DataFrame, model_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and token ids of every document, and whether decoding them gives the text again.

    Null and empty texts have no tokens.  The vocabulary writes U+2581 as a space, so a text that
    holds that character is compared after the same change.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def compute(texts: list[bytes]) -> dict[str, object]:
        ids = encode_texts(shared.value, texts)
        same = [decode_ids(shared.value, i) == t.replace(SPACE, b" ") for i, t in zip(ids, texts)]
        return {"n_tokens": [len(i) for i in ids], "token_ids": ids, "round_trip": same}

    return map_texts(docs, compute, "n_tokens int, token_ids array<int>, round_trip boolean", keep=keep)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents; null and empty id lists give empty texts."""
    import pandas as pd

    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [decode_ids(shared.value, np.asarray(i, np.int64)).decode(errors="replace") for i in batch["token_ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts})

    rows = encoded.select("doc_id", F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids"))
    return rows.mapInPandas(run, encoded.select("doc_id", F.lit("").alias("text")).schema)


def sentencepiece_ids(spark, folder: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document in ``folder``; the model defaults to the one in TOKENIZER_DIR."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), model_file or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
