import random
from collections import Counter

from pyspark.sql import functions as F

from strata.operators import graph, sampling
from tests.fixtures import device_frame, subscription_frame


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_connected_components_follow_long_chains(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 160)]  # a 60-edge chain
    rand = [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)]
    edges = [(u, v) for u, v in chain + rand if u != v]
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got == _union_find(edges)


def test_sample_is_repeatable_subset_with_expected_size(spark):
    devices = device_frame(spark)
    subs = subscription_frame(spark)
    # Made-up fan-out: many copies of the same pair to exercise per-copy draws.
    devices = devices.unionByName(devices.where(F.col("user_id") == 1).crossJoin(
        spark.range(300).select()).select(devices.columns))
    a = Counter(tuple(r) for r in sampling.sample_obt(devices, subs, default=0.1, seed=5).collect())
    b = Counter(tuple(r) for r in sampling.sample_obt(devices, subs, default=0.1, seed=5).collect())
    assert a == b
    from strata.operators.marts import obt

    population = Counter(tuple(r) for r in obt(devices, subs).collect())
    assert all(population[k] >= c for k, c in a.items())
    n = sum(population.values())
    size = sum(a.values())
    assert 0.1 * n - 4 * (0.09 * n) ** 0.5 - 2 <= size <= 0.1 * n + 4 * (0.09 * n) ** 0.5 + 2


def test_sample_of_a_huge_copy_group_is_chunked_and_binomial(spark):
    # Made-up rows: one device row repeated 12000 times and one matching subscription, so a single
    # pair of grouped rows stands for 12000 identical obt rows (three chunks of draws).
    device = device_frame(spark).where(F.col("id") == 1)
    devices = device.crossJoin(spark.range(12000).select()).select(device.columns)
    subs = subscription_frame(spark).where(F.col("id") == 1)
    rows = sampling.sample_obt(devices, subs, default=0.1, seed=11).collect()
    n = 12000
    assert 0.1 * n - 4 * (0.09 * n) ** 0.5 - 2 <= len(rows) <= 0.1 * n + 4 * (0.09 * n) ** 0.5 + 2
    again = sampling.sample_obt(devices, subs, default=0.1, seed=11).count()
    assert again == len(rows)
