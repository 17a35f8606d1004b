"""Erasing users from a lake and taking the copies of reruns out of it.  All rows are made up for the tests."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.plans import erasure
from strata.plans.erased import USER, hash_user, leave_out, mark_users, users_among
from strata.plans.lake import read_bronze, read_silver
from strata.plans.layers import GOLD_ORDER, read_gold
from strata.plans.pipeline import run_incremental
from strata.session import stepping_clock
from strata.specs import FEEDS
from tests.fixtures import device_frame, subscription_frame

T0 = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)


def landings(spark, suffix="", **changes):
    frames = {"device": device_frame(spark), "subscription": subscription_frame(spark)}
    renamed = {"landing_file": F.concat("landing_file", F.lit(suffix)), **{k: F.lit(v) for k, v in changes.items()}}
    return {name: frame.withColumns(renamed) for name, frame in frames.items()}


def both(*several):
    return {name: several[0][name].unionByName(several[1][name]) for name in several[0]}


def records(spark, lake):
    """What bronze, silver and gold hold, without load times."""
    found = {}
    for name, feed in FEEDS.items():
        for layer, read in (("bronze", read_bronze), ("silver", read_silver)):
            rows = read(spark, lake, feed).select(*feed.record_names, "landing_file").collect()
            found[layer, name] = Counter(map(tuple, rows))
    for name in GOLD_ORDER:
        table = read_gold(spark, lake, name)
        found[name] = Counter(map(tuple, table.select(*[c for c in table.columns if "time" not in c and c != "date"]).collect()))
    return found


def stored_users(lake):
    """User ids in all files of the lake, visible or not."""
    frames = [pd.read_parquet(p, partitioning=None) for p in Path(lake.root).rglob("*.parquet")]
    return {int(u) for f in frames if "user_id" in f for u in f["user_id"].dropna()}


def test_erased_users_are_in_no_file_and_stay_away(spark, tmp_lake, tmp_path, monkeypatch):
    from strata.plans.lake import Lake

    clock = stepping_clock(T0)
    run_incremental(spark, tmp_lake, landings(spark), clock=clock, extend=True)
    only_one = landings(spark, ".one", user_id=1)
    run_incremental(spark, tmp_lake, both(landings(spark), only_one), clock=clock, extend=True)
    run_incremental(spark, tmp_lake, both(landings(spark), landings(spark, ".stopped")), clock=clock, stop_after_bronze=True)
    asked = spark.createDataFrame([(1,), (1,), (None,), (77,)], "user_id bigint")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before gold")

    with monkeypatch.context() as m:
        m.setattr(erasure, "refresh_gold", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_users(spark, tmp_lake, asked, clock=clock)
    erasure.erase_users(spark, tmp_lake, asked.limit(0), clock=clock)
    assert stored_users(tmp_lake) == {2, 3, 9}

    left = {name: frame.where("user_id is null or user_id <> 1") for name, frame in landings(spark).items()}
    expected = Lake(str(tmp_path / "expected"))
    run_incremental(spark, expected, left, clock=clock)
    assert records(spark, tmp_lake) == records(spark, expected)
    assert not erasure.erase_users(spark, tmp_lake, asked, clock=clock, recount=False)

    later = both(both(landings(spark), only_one), landings(spark, ".later", user_id=1))
    report = run_incremental(spark, tmp_lake, later, clock=clock)
    assert {r["rows"] for r in report.loaded["device"].collect()} == {0}
    assert run_incremental(spark, tmp_lake, later, clock=clock).batch_id is None
    assert records(spark, tmp_lake) == records(spark, expected) and 1 not in stored_users(tmp_lake)


def test_rows_are_matched_with_erased_users_by_their_plain_ids(spark):
    rows = spark.createDataFrame(
        [(1, None), (1, None), (2, None), (None, None), (None, '{"user_id": "3", "id": ')], "user_id bigint, _corrupt_record string"
    )  # the malformed line is made up
    asked = spark.createDataFrame([(1,), (3,), (4,)], "user_id bigint").select(hash_user(F.col("user_id")).alias("user_hash"))
    assert sorted(r[0] for r in users_among(rows, asked).collect()) == ["1", "3"]


def test_erased_rows_are_taken_out_of_the_counts(spark, tmp_lake, tmp_path):
    from strata.plans.lake import Lake

    clock, expected = stepping_clock(T0), Lake(str(tmp_path / "expected"))
    run_incremental(spark, tmp_lake, landings(spark), clock=clock)
    erasure.erase_users(spark, tmp_lake, spark.createDataFrame([(2,), (9,)], "user_id bigint"), clock=clock, recount=False)
    left = {name: frame.where("user_id is null or user_id not in (2, 9)") for name, frame in landings(spark).items()}
    run_incremental(spark, expected, left, clock=clock)
    assert records(spark, tmp_lake) == records(spark, expected) and stored_users(tmp_lake) == {1, 3}


def test_rows_of_other_users_stay_without_being_compared(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 50 != 0, (F.col("id") % 7000).cast("string")).alias(USER), "id")
    gone = spark.range(1000).select((F.col("id") * 2).cast("string").alias(USER))
    wanted = rows.join(gone, USER, "left_anti")
    assert Counter(map(tuple, leave_out(rows, gone).collect())) == Counter(map(tuple, wanted.collect()))
    assert mark_users(rows, gone).where("_marked").count() < rows.count() - wanted.count() + 0.2 * wanted.count()
    assert leave_out(rows, gone.limit(0)).count() == rows.count()
