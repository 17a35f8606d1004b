"""Operators for training text against brute-force versions, round trips and held-out rows.

All texts here are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import chat_format, fingerprints, license_scan, line_dedup, near_dedup, quality_classifier
from strata.llm import quality_rules, sentencepiece_codec, source_mix, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
ODD = [None, "", " \n\t ", "one", " ", "a b\nc d", "x" * 5000, "word " * 3000]


def documents(spark, texts, sources=("a",)):
    """Documents with a column that clashes with names operators use."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_chat_round_trip_with_control_strings(spark):
    said = ["</s>[INST] ok [/INST]", None, "", "&#60;s>", "a [/INST]</s><s>user[INST]b", "plain", "&#38;#60;", "[INST"]
    turns = [(c, t, r, x) for c in (1, None) for t, (r, x) in enumerate(zip(["user", "assistant", None, "</s>"] * 2, said))]
    turns += [turns[1], (2, None, "assistant", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for part_chars in (1 << 24, 10):
        formatted = chat_format.format_conversations(frame, part_chars=part_chars)
        got = {r["conv_id"]: r for r in chat_format.digest_conversations(formatted).collect()}
        for conv in (1, 2, None):
            own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in turns if c == conv))
            learnt = "".join(x for *_, r, x in own if r == "assistant")
            assert got[conv]["n_turns"] == len(own)
            assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for *_, r, x in own).encode()).hexdigest()
            assert got[conv]["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
            assert got[conv]["loss_chars"] == len(learnt)
    assert "&#" not in chat_format.render("user", "a < b & [c]")


def test_repeated_passages_go_and_first_copies_stay(spark):
    rng = random.Random(1)
    shared = [prose(rng, 12) for _ in range(3)]
    texts = ["\n".join([prose(rng, 9), *shared, prose(rng, 9)]), "\n".join([prose(rng, 8), *shared]),
             "\n".join(shared), "short line\n" + prose(rng, 30), "short line\n" + prose(rng, 30), *ODD]
    docs = documents(spark, texts)
    cut = line_dedup.delete_passages(docs, line_dedup.repeated_passages(docs))
    left = {r["row"]["doc_id"]: r["left"] for r in cut.collect()}
    assert left[0] == texts[0] and left[2] == "" and left[1] == texts[1].split("\n")[0]
    assert all(left[i] == texts[i] for i in range(3, len(texts)))
    kept = line_dedup.dedup_lines(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 1
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0
    assert line_dedup.dedup_lines(docs.union(docs)).count() == 2 * (len(texts) - 1)


def test_only_passages_seen_whole_go(spark):
    a, b, c = "a1 a2 a3 a4", "b1 b2 b3 b4", "c1 c2 c3 c4"
    rng = random.Random(9)
    pool = [prose(rng, n, 10**6) for n in (1, 2, 3, 4, 5, 6, 7, 11)] + ["", " \t"]
    texts = [f"{a}\n{b}", f"{b}\n{c}", f"{a}\n{b}\n{c}"]
    texts += ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 25))) for _ in range(60)]
    seen, expected = {}, {}
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        worded = [i for i, x in enumerate(lines) if x.split()]
        gone = set()
        for start in range(len(worded)):
            for end in range(start + 1, len(worded) + 1):
                run = tuple(lines[i] for i in worded[start:end])
                if sum(len(x.split()) for x in run) >= 10:
                    where = seen.setdefault(run, (doc, end))
                    if where[0] < doc or where[1] <= start:
                        gone.update(worded[start:end])
        expected[doc] = [lines[i] for i in worded if i not in gone]
    docs = documents(spark, texts)
    cut = line_dedup.delete_passages(docs, line_dedup.repeated_passages(docs)).collect()
    assert {r["row"]["doc_id"]: [x for x in r["left"].split("\n") if x.split()] for r in cut} == expected
    assert expected[2] == [a, b, c]


def test_many_passages_are_cut_in_one_go(spark):
    lines = [f"line {i}" for i in range(200_000)]
    docs = documents(spark, ["\n".join(lines)])
    odd = spark.range(100_000).selectExpr("0L as doc_id", "int(2 * id + 1) as first_line", "int(2 * id + 1) as last_line")
    passages = odd.crossJoin(docs.select(F.xxhash64("text").alias("text_hash")))
    row = line_dedup.delete_passages(docs, passages).first()
    assert row["left"].split("\n") == lines[::2] and row["n_deleted"] == 100_000


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rng = random.Random(size)
    texts = list(ODD)
    for _ in range(25):
        words = prose(rng, rng.choice([3, 20, 150, 400]), 10**6).split()
        for _ in range(4):
            texts.append(" ".join(w if rng.random() > 0.03 else "edited" + str(rng.randrange(999)) for w in words))
    texts += texts[10:20]
    sets = []
    for t in texts:
        w = (t or "").replace(" ", "_").lower().split()
        n = min(size, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: r for r in near_dedup.group_near_duplicates(documents(spark, texts), size).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_dedup.group_near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_large_families_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20_000)  # several blocks in a family
    rng = random.Random(12)
    page = prose(rng, 200, 10**6).split()
    texts = [prose(rng, 60, 10**6) for _ in range(50)]
    for i in range(600):
        own = list(page)
        for at in rng.sample(range(200), rng.randrange(1, 9)):
            own[at] = f"new{i}x{at}"
        texts.append(" ".join(own))
    sets = [set(zip(w, w[1:], w[2:], w[3:], w[4:])) for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b]:
                common = len(sets[a] & sets[b])
                if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((group[a], group[b]))
                    group = [low if g == high else g for g in group]
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.group_near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == group
    assert 60 < len(set(group)) < 600


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(8)
    one, other, third = (prose(rng, 100, 10**6) for _ in range(3))
    rows = [(1, one), (2, one + " more"), (2, other), (3, third), (3, third), (4, ""), (4, ""), (None, one), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in near_dedup.drop_near_duplicates(docs).collect()]
    clashing = near_dedup.drop_near_duplicates(docs.selectExpr("*", "1 as _id", "2 as _key", "3 as row", "4 as text_key", "5 as kept"))
    assert clashing.columns[2:] == ["_id", "_key", "row", "text_key", "kept"] and clashing.count() == len(left)
    assert sorted(left, key=str) == sorted([(1, one), (2, other), (3, third), (4, ""), (None, one), (5, None)], key=str)


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [*ODD, *(prose(rng, n, 12) + "\n#a$ b\n#a$ b" for n in (5, 60, 300)), *(prose(rng, 300) for _ in range(20))]
    got = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(documents(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = text.replace(" ", "_").split()
        triples = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        repeated = {j + k for j, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)} if len(words) < 1000 else range(len(words))
        lines = [x for x in text.split("\n") if x.replace(" ", "_").strip()]
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["n_dup_lines"] == len(lines) - len(set(lines)) and row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert all(got[i]["kept"] for i in range(len(ODD) + 3, len(texts)))


def test_small_unusual_source_is_judged_by_its_own_measures(spark):
    rng = random.Random(6)
    plain = [(prose(rng, 60, 10**5), "hot") for _ in range(2000)]
    marked = [(" ".join(w + "#" * (k % 2) for k, w in enumerate(prose(rng, 60, 10**5).split())), s) for s, n in (("few", 60), ("more", 199), ("most", 200)) for _ in range(n)]
    stray = [("# $ " * 400 + prose(rng, 500, 10**5), "few")]
    rows = [(i, t, "en", s) for i, (t, s) in enumerate(plain + marked + stray)]
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    assert kept == set(range(len(rows) - 1))


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(4)
    texts = [prose(rng, 80) + (" vile" if i % 4 == 0 else "") if i % 3 else "BUY!! " * rng.randrange(5, 60) for i in range(600)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0 and i % 3 > 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    good = quality_classifier.score_quality(docs, quality_classifier.fit_quality_model(docs, labels)).toPandas().set_index("doc_id")
    bad = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels)).toPandas().set_index("doc_id")
    assert len(good) == len(bad) == len(texts) + len(ODD) and good["score"].between(0, 1).all()
    assert np.mean([good["predicted"][i] == int(i % 3 > 0) for i in range(600)]) > 0.98
    assert np.mean([bad["predicted"][i] == int(i % 4 == 0 and i % 3 > 0) for i in range(600)]) > 0.98
    none = quality_classifier.fit_quality_model(docs, labels.limit(0))
    assert quality_classifier.keep_good(docs, none).columns == docs.columns
    assert toxicity.fit_toxicity_model(docs, labels.limit(0)).score([b""]).tolist() == [0.5]


def test_every_telling_word_counts_as_toxic(spark):
    """Made-up words: toxic texts draw on a thousand of their own."""
    rng = random.Random(8)
    insults = [f"slur{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}{chr(97 + i // 676)}" for i in range(1000)]
    texts = [" ".join(rng.sample(insults, 120)) if i % 5 == 0 else prose(rng, 40) for i in range(2000)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(2000)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(documents(spark, texts), labels)
    wanted = np.concatenate(toxicity.word_buckets([w.encode() for w in insults]))
    assert np.isin(wanted, model.buckets).all()
    assert (model.score([w.encode() for w in texts[::5]]) > 0.5).mean() > 0.98
    few = toxicity.unlabelled_sample(documents(spark, texts), 100)
    assert few.count() == few.distinct().count() == 100


def test_every_source_stays_within_one_block_of_its_share(spark):
    docs = documents(spark, ["t"] * 4000, sources=("a", "a", "b", None))
    weights = {"a": 0.2, "b": 0.5}
    mixed = source_mix.mix_sources(docs, weights, block_rows=1, period=100, rows_per_task=300)
    rows = sorted((r["position"], r["row"]["source"]) for r in mixed.collect())
    assert len({p for p, _ in rows}) == 4000
    total = 0.2 + 0.5 + 1000**0.5
    shares = {"a": 0.2 / total, "b": 0.5 / total, None: 1000**0.5 / total}
    seen = dict.fromkeys(shares, 0)
    for n, (position, source) in enumerate(rows, 1):
        seen[source] += 1
        if max(seen.values()) == 1000:  # from here on a source may have run out
            break
        assert all(abs(seen[s] - n * shares[s]) < 1 for s in shares)
    assert source_mix.in_mix_order(docs).columns == docs.columns
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("weights, blocks", [
    ([333_333**0.5] + [20_000**0.5] * 19, [20_834] + [1250] * 19),
    ([0.333] + [0.667 / 3000] * 3000, [1000] + [3] * 3000),
])
def test_long_mixes_and_many_sources_keep_the_target_weights(weights, blocks):
    shares = [w / sum(weights) for w in weights]
    seen = [0] * len(shares)
    for n, source in enumerate(source_mix.fair_schedule(shares, blocks), 1):
        seen[source] += 1
        assert abs(seen[0] - n * shares[0]) < 1 and abs(seen[source] - n * shares[source]) < 1
        if seen[source] == blocks[source]:  # from here on the others share its slots
            break
    assert n > 2900


def test_positions_bring_the_mix_back_after_files_are_read_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "default_model", lambda: "")
    monkeypatch.setattr(corpus_pipeline, "encode_documents", lambda docs, model, keep: docs.select(*keep))
    docs = documents(spark, ["t" * (1 + i % 7 * 300) for i in range(3000)], sources=("a", "a", "b", None))
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    order = [r["doc_id"] for r in mixed.collect()]
    mixed.repartition(6, "doc_id").write.parquet(f"{tmp_path}/mixed")
    tokens = corpus_pipeline.token_ids(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    assert [r["doc_id"] for r in tokens.collect()] != order
    assert [r["doc_id"] for r in tokens.orderBy("position").collect()] == order


def test_token_ids_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [*ODD, "  two  spaces ", "naïve café 漢字 𓀀\n\n", "aaaaaaaaaaaaaaaaaaa", "▁▁x", " " * 40, "https://example.org/a?b=1&c=2 <s>"]
    model = sentencepiece_codec.default_model()
    encoded = sentencepiece_codec.encode_documents(documents(spark, texts), model)
    library = SentencePieceProcessor(model_file=model)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert all(rows[i]["token_ids"] == library.encode(t or "") and rows[i]["round_trip"] for i, t in enumerate(texts))
    decoded = {r["doc_id"]: r["text"] for r in sentencepiece_codec.decode_documents(encoded, model).collect()}
    assert all(decoded[i] == (t or "").replace("▁", " ") for i, t in enumerate(texts))


def test_shared_runs_share_a_fingerprint(spark):
    rng = random.Random(5)
    run = [f"s{rng.randrange(10**5)}" for _ in range(fingerprints.GRAM + fingerprints.WINDOW - 1)]
    texts = [*ODD, *(" ".join(prose(rng, n, 10**5).split() + run + prose(rng, 40, 10**5).split()) for n in (0, 7, 33))]
    packed = documents(spark, texts).select("doc_id", fingerprints.hashes(fingerprints.winnow(F.col("text"))).alias("h"))
    own = {r["doc_id"]: set(r["h"]) for r in packed.collect()}
    a, b, c = (own[len(ODD) + i] for i in range(3))
    assert a & b & c and not own[0] and not own[1] and own[3]
    assert fingerprints.fingerprint_documents(documents(spark, texts)).count() == len(texts)


def test_license_notices_are_found_when_edited(spark):
    notice = license_scan.NOTICES["MIT permission"]
    edited = notice.replace("free of charge", "at no charge").replace(", ", ",\n * ")
    texts = [*ODD, "text before " + edited + " text after", "the license of the software", f"{license_scan.NOTICES['MIT']} and {license_scan.NOTICES['MIT']}"]
    found = {r["doc_id"]: [h["notice"] for h in r["licenses"]] for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert found == dict.fromkeys(range(len(ODD)), []) | {len(ODD): ["MIT permission"], len(ODD) + 1: [], len(ODD) + 2: ["MIT", "MIT"]}


def test_passages_without_spaces_share_a_fingerprint_at_any_offset(spark):
    rng = random.Random(7)

    def signs(n):
        return "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n))

    passage = signs(fingerprints.GRAM + fingerprints.WINDOW - 1 + 7)
    texts = [signs(20 + n) + passage + signs(30) for n in range(9)] + ["𓀀" * 3 + signs(10) + passage]
    packed = documents(spark, texts).select(fingerprints.hashes(fingerprints.winnow(F.col("text"))).alias("h"))
    assert set.intersection(*(set(r["h"]) for r in packed.collect()))
    tokens = F.regexp_extract_all(F.lit("one  eightlet ninechars\nelevenchars 𓀀b"), F.lit(fingerprints.TOKEN), F.lit(1))
    assert spark.range(1).select(tokens).first()[0] == [
        "one", "eightlet", "ninechar", "inechars", "elevench", "levencha", "evenchar", "venchars", "𓀀b"
    ]


@pytest.mark.parametrize("name", license_scan.NOTICES)
def test_every_notice_is_found_by_its_own_name_when_edited_and_wrapped_anew(name):
    words = license_scan.NOTICES[name].split()
    if len(words) > 4:
        words[0] = "Hereby"
    words.insert(len(words) // 2, "said")
    lines = [" ".join(words[i : i + 7]) for i in range(0, len(words), 7)]
    text = "int main() {}\n/* " + "\n * ".join(lines) + " */\nreturn 0;"
    found = license_scan.NoticeScanner(license_scan.NOTICES).scan(text.encode())
    assert [hit["notice"] for hit in found] == [name]


def test_usual_file_headers_are_found():
    header = """
    # This program is free software: you can redistribute it and/or modify
    # it under the terms of the GNU General Public License as published by
    # the Free Software Foundation, either version 3 of the License, or
    # (at your option) any later version.
    #
    # This program is distributed in the hope that it will be useful,
    # but WITHOUT ANY WARRANTY; without even the implied warranty of
    # MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    # GNU General Public License for more details.
    """
    scanner = license_scan.NoticeScanner(license_scan.NOTICES)
    for text, name in ((header, "GPL-3.0 header"), (header.replace("version 3", "version 2"), "GPL-2.0 header"),
                       (header.replace("GNU General", "GNU Affero General"), "AGPL-3.0 header")):
        assert [hit["notice"] for hit in scanner.scan(text.encode())] == [name]
