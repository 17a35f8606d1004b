"""Count the tokens of every text without keeping them.

Texts reach the tokenizer in batches of about equal bytes.  A SentencePiece vocabulary whose pieces never
reach over the start of a run of spaces lets a text be cut there: the parts have the same tokens as the
whole.  So texts are cut at every such place, however long they are, and of the parts in a batch only the
distinct ones are encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import map_texts

SPACE = "▁"
_PARTS = re.compile(rb" +[^ ]*")
#: Stands before a part, so that the part's own first space counts as one inside a text.
_BEFORE = b"x"
Counter = Callable[[list[bytes]], list[int]]


def _sentencepiece_counter(model: bytes, max_parts: int) -> Counter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    separable = not any(SPACE in p.lstrip(SPACE) for p in pieces)

    def lengths(texts: list[bytes]) -> list[int]:
        return [len(ids) for ids in processor.encode(texts, num_threads=1)]

    before = lengths([_BEFORE])[0]
    known: dict[bytes, int] = {}

    def count(texts: list[bytes]) -> list[int]:
        if not separable:
            return lengths(texts)
        # the vocabulary writes a space as U+2581, and puts one before every text
        parts = [_PARTS.findall(b" " + t.replace(SPACE.encode(), b" ")) if t else [] for t in texts]
        if len(known) > max_parts:
            known.clear()
        new = list(set().union(*parts) - known.keys())
        known.update(zip(new, (n - before for n in lengths([_BEFORE + p for p in new]))))
        return [sum(map(known.__getitem__, own)) for own in parts]

    return count


def _tokenizers_counter(model: bytes) -> Counter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[bytes]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    return count


def count_tokens(
    docs: DataFrame, model_file: str, *, limit: int = 4096, keep: tuple[str, ...] = ("doc_id",), max_parts: int = 1 << 20
) -> DataFrame:
    """The ``keep`` columns, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    ``model_file`` is a SentencePiece ``.model`` or a ``.json`` file of the tokenizers library; the driver
    reads it and tasks get its content.  No begin, end or other special token is added.  Null texts count
    as empty and have no tokens; repeated rows each come back, and an empty table gives an empty one.
    Each Python process remembers the counts of up to about ``max_parts`` parts.  Texts are cut for
    SentencePiece only: a ``.json`` file may hold rules that look across any place.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    is_json = model_file.endswith(".json")
    made: list[Counter] = []

    def compute(texts: list[bytes]) -> dict[str, object]:
        if not made:  # once for all batches of a task
            made.append(_tokenizers_counter(shared.value) if is_json else _sentencepiece_counter(shared.value, max_parts))
        return {"n_bytes": [len(t) for t in texts], "n_tokens": made[0](texts)}

    counted = map_texts(docs, compute, "n_bytes long, n_tokens long", keep=keep)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark, folder: str, model_file: str | None = None) -> DataFrame:
    """Token counts of every document in ``folder``; the model defaults to the one in TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), model_file)
