"""Token counts against the tokenizer's own, on made-up texts."""

import os
import random

import pytest

from strata.llm.token_counts import count_tokens


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_encoding_whole_texts(spark, name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, name)
    rng = random.Random(4)
    parts = [" ", "  ", "▁", "a", "the", "\n", "\t", "\0", "\xa0", "é", "漢字", "<s>", "</s>", "<|endoftext|>", "🙂", "1", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(3000)]
    texts += [None, "", "word " * 300_000, "x" * 20_000, texts[5], texts[5]]
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        expected = [len(e) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    else:
        from sentencepiece import SentencePieceProcessor

        expected = [len(e) for e in SentencePieceProcessor(model_file=path).encode([t or "" for t in texts], num_threads=1)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r["doc_id"]: r for r in count_tokens(docs, path, max_parts=500).collect()}
    assert [got[i]["n_tokens"] for i in range(len(texts))] == expected
    assert all(got[i]["n_bytes"] == len((t or "").encode()) for i, t in enumerate(texts))
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in got.values())
    assert count_tokens(docs.limit(0), path).count() == 0
