"""Runs from raw landing files to gold.  All files are made up for the tests."""

import json

import pytest

from strata.plans.lake import read_bronze, read_history
from strata.plans.layers import read_gold
from strata.plans.pipeline import run_raw
from strata.specs import DEVICE, SUBSCRIPTION


@pytest.fixture
def landing(tmp_path):
    for feed in ("device", "subscription"):
        (tmp_path / feed / "2025-01").mkdir(parents=True)

    def put(feed, name, *lines):
        text = "\n".join(line if isinstance(line, str) else json.dumps(line) for line in lines)
        (tmp_path / feed / name).write_text(text)

    put.folders = {f: str(tmp_path / f) for f in ("device", "subscription")}
    return put


def test_second_run_opens_new_files_only(spark, tmp_lake, landing):
    landing("device", "2025-01/a.json", {"id": 1, "user_id": 7, "model": "x"}, [{"id": 2, "user_id": "7.9"}, 42], '{"id": 3, "user_id": 7, "mod',
            '{"id": 4, "user_id": 8, "version": 14.50, "firmware": {"signed": true}, "model": 14.50}', " ")
    landing("device", "blank.json", "", " ")
    landing("subscription", "a b%20[1].json", {"id": 1, "user_id": 7, "plan": "Plus"}, {"id": 2, "user_id": "none", "plan": "Basic"})
    first = run_raw(spark, tmp_lake, landing.folders)
    assert sorted(r["rows"] for r in first.loaded["device"].collect()) == [0, 5]
    bronze = {(r["id"], r["_corrupt_record"]): r for r in read_bronze(spark, tmp_lake, DEVICE).collect()}
    assert set(bronze) == {(1, None), (2, None), (4, None), (None, "42"), (None, '{"id": 3, "user_id": 7, "mod')}
    assert bronze[4, None]["other_fields"] == {"firmware": '{"signed":true}', "version": "14.5"}
    assert (bronze[4, None]["version"], bronze[4, None]["model"]) == (14, "14.50")
    assert bronze[2, None]["other_fields"] == {"user_id": '"7.9"'} and bronze[1, None]["other_fields"] is None
    assert sorted(r["model"] or "" for r in read_gold(spark, tmp_lake, "obt").collect()) == ["", "x"]

    for feed, name in (("device", "2025-01/a.json"), ("subscription", "a b%20[1].json")):
        landing(feed, name, {"id": 99, "user_id": 7})  # would show if an old file were opened again
    landing("subscription", "b.json", {"id": 3, "user_id": 8, "coupon": {"code": "c"}})
    second = run_raw(spark, tmp_lake, landing.folders)
    assert list(second.loaded) == ["subscription"] and second.batch_id > first.batch_id
    assert {r["id"] for r in read_bronze(spark, tmp_lake, SUBSCRIPTION).collect()} == {1, 2, 3}
    assert {r["user_id"] for r in read_gold(spark, tmp_lake, "obt").collect()} == {7, 8}

    entries = read_history(spark, tmp_lake).count()
    third = run_raw(spark, tmp_lake, landing.folders)
    assert third.batch_id is None and not third.gold_refreshed and read_history(spark, tmp_lake).count() == entries
