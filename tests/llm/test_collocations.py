"""Mined phrases against counting by hand.  All texts are made up for the tests."""

import random
import re
from collections import Counter

from strata.llm.collocations import count_phrases, mine_collocations

DOCS = "doc_id long, text string, lang string, f long, phrase string"


def by_hand(rows, max_words, min_count, top):
    found = []
    for lang in {r[1] or "und" for r in rows}:
        f, n = Counter(), 0
        for text in (t or "" for t, own in rows if (own or "und") == lang):
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(" ".join(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
        phrases = {p: a for p, a in f.items() if " " in p and a >= min_count}
        ranked = []
        for p, a in phrases.items():
            w = p.split(" ")
            cuts = [(1000000 * a * a // (f[" ".join(w[:k])] * f[" ".join(w[k:])]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            if any(f" {p} " in f" {q} " and q != p and 100 * b >= 50 * a for q, b in phrases.items()):
                continue
            ranked.append((-score, -a, p.encode(), f[" ".join(w[:k])], f[" ".join(w[k:])]))
        for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, i, p.decode(), -a, left, right, n, -score))
    return sorted(found)


def test_phrases_equal_counting_by_hand(spark):
    rng = random.Random(3)
    words = ["The", "of", "ÉA", "x\x01", "new", "york", "city", "a", "b", "-", "\x02", "\xa0", "und"]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "!", ""]
    weights = range(len(words), 0, -1)
    rows = [(None, "en"), ("", None), (" \t", "en"), ("new york city " * 40, "en"), ("a b " * 3000, "de"), ("x" * 9000, "xx yy")]
    for i in range(400):
        text = "".join(rng.choices(words, weights)[0] + rng.choice(ends) for _ in range(rng.randrange(60)))
        rows += [(text, rng.choice(["en", "en", "en", "de", None, "xx yy"]))] * (2 if i % 50 == 0 else 1)
    docs = spark.createDataFrame([(i, *r, 1, "mine") for i, r in enumerate(rows)], DOCS).repartition(5)
    for sizes in ({"range_bytes": 3000, "lot_bytes": 2000}, {}):
        for max_words, top in ((3, 25), (4, 10**6)):
            got = mine_collocations(docs, max_words=max_words, top=top, **sizes).collect()
            assert sorted(map(tuple, got)) == by_hand(rows, max_words, 10, top)
    assert mine_collocations(docs.limit(0)).count() == 0


def test_every_task_unites_one_range_of_phrases(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(50)) for _ in range(100)]
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(3)
    phrases = count_phrases(docs, 3, 1, range_bytes=1000, lot_bytes=4000)
    tasks = phrases.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(tasks) > 10 and min(tasks) > 0
