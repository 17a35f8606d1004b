"""Landing files that arrive again under their name.  All rows are made up for the tests."""

import datetime as dt

import pytest

from strata.plans import resent
from strata.plans.erasure import erase_users
from strata.plans.layers import extend_obt, read_gold
from strata.plans.pipeline import run_incremental
from strata.plans.resent import replace_resent
from strata.session import stepping_clock
from tests.test_erasure_and_repair import landings

T0 = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)


def test_stopped_replacement_is_finished_and_erased_users_stay_away(spark, tmp_lake, tmp_path, monkeypatch):
    clock = stepping_clock(T0)
    run_incremental(spark, tmp_lake, landings(spark), clock=clock)
    erase_users(spark, tmp_lake, spark.createDataFrame([(1,)], "user_id bigint"), clock=clock)
    assert replace_resent(spark, tmp_lake, landings(spark), clock=clock).isEmpty()

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before silver")

    changed = landings(spark, platform="tv", plan="Gold")
    changed["device"], changed["subscription"] = changed["device"].drop("plan"), changed["subscription"].drop("platform")
    with monkeypatch.context() as m:
        m.setattr(resent, "promote_pending", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            replace_resent(spark, tmp_lake, changed, clock=clock)
    run_incremental(spark, tmp_lake, changed, clock=clock, extend=True)
    assert extend_obt(spark, tmp_lake, clock=clock) is None
    pairs = read_gold(spark, tmp_lake, "obt").select("user_id", "platform", "plan").collect()
    assert sorted(map(tuple, pairs)) == [(2, "tv", "Gold")] * 2


def test_rows_of_changed_files_are_found_without_shuffling_landing(spark, tmp_lake, monkeypatch):
    class Reached(Exception):
        pass

    def load(rows, *args, **kwargs):
        raise Reached(rows._jdf.queryExecution().executedPlan().toString())

    files = spark.createDataFrame([("a",)], "file_path string")
    monkeypatch.setattr(resent, "changed_files", lambda *args: files)
    monkeypatch.setattr(resent, "_silver_rows", lambda *args: files)
    monkeypatch.setattr(resent, "load_bronze", load)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the tables were large
    try:
        with pytest.raises(Reached) as reached:
            resent.replace_resent(spark, tmp_lake, {"device": landings(spark)["device"]})
    finally:
        spark.conf.set(limit, before)
    assert "hashpartitioning" not in str(reached.value)
