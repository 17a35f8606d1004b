"""The conversation trie against a plain dictionary of prefixes.  All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

from strata.llm.prefix_trie import build_trie, subtree_sums

TURNS = "conv_id long, turn long, role string, text string, depth string, weight long"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        said = conversations[conv_id]
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    sums = {}
    for prefix in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        own = (len(members[prefix]) - 1) * words
        below = [sums[c] for c in children[prefix]]
        sums[prefix] = (sum(b[0] for b in below) or int(not below), own + sum(b[1] for b in below))
    return {
        (ids[0], len(prefix)): (
            members[prefix[:-1]][0] if prefix else None, len(ids), len(children[prefix]), *sums[prefix],
            hashlib.sha256(",".join(str(i) for i in ids if len(conversations[i]) == len(prefix)).encode()).hexdigest(),
        )
        for prefix, ids in members.items()
    }


def as_found(trie) -> dict[tuple[int, int], tuple]:
    columns = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = trie.collect()
    found = {(r["conv_id"], r["depth"]): tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def check(spark, conversations):
    rows = [(c, t, *turn, "mine", 7) for c, said in conversations.items() for t, turn in enumerate(said)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert as_found(build_trie(spark.createDataFrame(rows, TURNS), ids)) == plain_trie(conversations)


def test_bushy_trie_with_copies_and_a_long_chain(spark):
    rng = random.Random(1)
    said = [(role, text) for role in ("user", "assistant") for text in ("", "yes", "a b\tc", "  x")]
    conversations = {c: [rng.choice(said) for _ in range(rng.randrange(6))] for c in range(-40, 400)}
    conversations |= {c: conversations[7] for c in range(9000, 13000, 7)}
    long = [("user", f"turn {i}") for i in range(700)]
    conversations |= {500: long, 501: long[:650], 502: long[:300] + long[:300], 503: []}
    check(spark, conversations)


def test_conversations_without_any_or_with_one_turn(spark):
    check(spark, {3: [], 4: []})
    check(spark, {3: [("user", "x")]})


def test_null_tied_and_repeated_turns(spark):
    turns = [(1, None, "user", "b"), (1, 0, None, None), (1, 0, None, None), (2, None, "user", "b"), (2, 5, "", ""),
             (2, 5, "", ""), (None, 1, "user", "lost")]
    frame = spark.createDataFrame([(*t, "mine", 7) for t in turns], TURNS)
    assert as_found(build_trie(frame)) == plain_trie({c: [("user", "b"), ("", ""), ("", "")] for c in (1, 2)})
    assert build_trie(frame.limit(0)).count() == 0


def test_sums_over_subtrees_of_a_forest():
    rng = random.Random(2)
    parents = [-1 if rng.random() < 0.01 else rng.randrange(max(0, i - 30), i) for i in range(1, 3000)]
    parents = [-1, *parents]
    values = [rng.randrange(100) for _ in parents]
    weights, expected = [1] * len(parents), list(values)
    for node in range(len(parents) - 1, -1, -1):
        if parents[node] >= 0:
            weights[parents[node]] += weights[node]
            expected[parents[node]] += expected[node]
    assert subtree_sums(parents, weights, [values]) == [expected]
