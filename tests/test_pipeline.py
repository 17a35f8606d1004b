import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import layers
from strata.plans.lake import read_bronze, read_history, read_silver
from strata.plans.layers import read_gold
from strata.plans.pipeline import landing_files, rows_of_files, run_full, run_incremental
from strata.session import stepping_clock
from strata.sinks.tables import SchemaMismatch
from strata.specs import FEEDS
from tests.fixtures import device_frame, subscription_frame

T0 = dt.datetime(2025, 1, 5, 10, 0, tzinfo=dt.timezone.utc)


def _landings(spark):
    return {"device": device_frame(spark), "subscription": subscription_frame(spark)}


def _counts(spark, lake):
    from strata.specs import DEVICE, SUBSCRIPTION

    return (
        read_bronze(spark, lake, DEVICE).count(),
        read_silver(spark, lake, DEVICE).count(),
        read_silver(spark, lake, SUBSCRIPTION).count(),
        read_gold(spark, lake, "obt").count(),
    )


def test_full_mode_reruns_grow_bronze_linearly_and_silver_quadratically(spark, tmp_lake):
    clock = stepping_clock(T0)
    expected = [(6, 6, 5, 6), (12, 18, 15, 54), (18, 36, 30, 216)]
    for want in expected:
        run_full(spark, tmp_lake, _landings(spark), clock=clock)
        assert _counts(spark, tmp_lake) == want
    ranks = {
        (r["user_id"], r["device_count"], r["rank"])
        for r in read_gold(spark, tmp_lake, "devices_count_by_users").collect()
    }
    assert ranks == {(1, 12, 1), (2, 12, 1), (3, 6, 3), (None, 6, 3)}


def test_incremental_reruns_change_nothing(spark, tmp_lake):
    clock = stepping_clock(T0)
    run_incremental(spark, tmp_lake, _landings(spark), clock=clock)
    first = _counts(spark, tmp_lake)
    history = read_history(spark, tmp_lake).count()
    report = run_incremental(spark, tmp_lake, _landings(spark), clock=clock)
    assert first == (6, 6, 5, 6)
    assert _counts(spark, tmp_lake) == first
    assert report.batch_id is None and not report.gold_refreshed
    assert read_history(spark, tmp_lake).count() == history


def test_retry_after_crash_between_write_and_commit_adds_no_duplicates(spark, tmp_lake):
    clock = stepping_clock(T0)
    run_incremental(spark, tmp_lake, _landings(spark), clock=clock, stop_after_bronze=True)
    run_incremental(spark, tmp_lake, _landings(spark), clock=clock)
    assert _counts(spark, tmp_lake) == (6, 6, 5, 6)


def test_new_file_is_loaded_once(spark, tmp_lake):
    clock = stepping_clock(T0)
    run_incremental(spark, tmp_lake, _landings(spark), clock=clock)
    more = device_frame(spark).withColumn("landing_file", F.lit("landing/device/b.json"))
    landings = {"device": device_frame(spark).unionByName(more), "subscription": subscription_frame(spark)}
    report = run_incremental(spark, tmp_lake, landings, clock=clock)
    loaded = {r["file_path"]: r["rows"] for r in report.loaded["device"].collect()}
    assert loaded == {"landing/device/b.json": 6}
    assert _counts(spark, tmp_lake)[0] == 12


def test_gold_load_times_and_dates(spark, tmp_lake):
    run_full(spark, tmp_lake, _landings(spark), clock=stepping_clock(T0))
    obt = read_gold(spark, tmp_lake, "obt")
    assert {str(r["date"]) for r in obt.collect()} == {"2025-01-05"}
    dev = read_gold(spark, tmp_lake, "devices").collect()
    assert all(r["bronze_ingestion_time"] < r["silver_ingestion_time"] < r["gold_ingestion_time"]
               for r in dev)


def test_bronze_stamps_lineage_and_rejects_changed_types(spark, tmp_lake):
    from strata.plans.layers import load_bronze
    from strata.specs import DEVICE

    clock = stepping_clock(T0)
    load_bronze(device_frame(spark), tmp_lake, DEVICE, batch_id=1, clock=clock, operator="tester")
    rows = read_bronze(spark, tmp_lake, DEVICE).collect()
    assert {r["bronze_rows_written"] for r in rows} == {6}
    assert {r["bronze_user_name"] for r in rows} == {"tester"}
    assert {r["bronze_source_system"] for r in rows} == {"demo_users"}
    assert '"name":"build_number"' in rows[0]["bronze_schema"]
    bad = device_frame(spark).withColumn("version", F.col("version").cast("string"))
    with pytest.raises(SchemaMismatch):
        load_bronze(bad, tmp_lake, DEVICE, batch_id=2, clock=clock, operator="tester")
    assert read_bronze(spark, tmp_lake, DEVICE).count() == 6


def test_catalog_tables_see_the_refreshed_gold(spark, tmp_lake):
    import uuid

    database = "gold_" + uuid.uuid4().hex[:8]
    run_full(spark, tmp_lake, _landings(spark), clock=stepping_clock(T0), database=database)
    assert spark.table(f"{database}.obt").count() == 6
    assert spark.table(f"{database}.devices").count() == 6
    parts = {c.name for c in spark.catalog.listColumns(f"{database}.devices") if c.isPartition}
    assert parts == {"year", "month", "day"}


def test_promotion_that_stopped_before_its_commit_leaves_no_rows(spark, tmp_lake, monkeypatch):
    """A run dies after writing silver; the next one has another file and must not double rows."""
    clock, landings = stepping_clock(T0), _landings(spark)
    run_incremental(spark, tmp_lake, landings, clock=clock)
    stored = {f: read_silver(spark, tmp_lake, FEEDS[f]).count() for f in landings}
    extra = {f: d.withColumn("landing_file", F.concat("landing_file", F.lit(".late"))) for f, d in landings.items()}
    later = {f: d.unionByName(extra[f]) for f, d in landings.items()}

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the silver commit")

    with monkeypatch.context() as m:
        m.setattr(layers, "append_entries", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run_incremental(spark, tmp_lake, later, clock=clock)
    more = {f: d.unionByName(extra[f].withColumn("landing_file", F.concat("landing_file", F.lit("2")))) for f, d in later.items()}
    run_incremental(spark, tmp_lake, more, clock=clock)
    assert {f: read_silver(spark, tmp_lake, FEEDS[f]).count() for f in more} == {f: 3 * n for f, n in stored.items()}


def test_failed_gold_refresh_leaves_the_previous_table(spark, tmp_lake):
    run_full(spark, tmp_lake, _landings(spark), clock=stepping_clock(T0))
    before = sorted(map(str, read_gold(spark, tmp_lake, "obt").collect()))
    frame = read_gold(spark, tmp_lake, "obt").drop("gold_ingestion_time", "date")
    failing = frame.withColumn("plan", F.when(F.rand(1) >= 0, F.raise_error(F.lit("stopped"))).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        layers.replace_gold(failing, tmp_lake, "obt", loaded_at=T0)
    assert sorted(map(str, read_gold(spark, tmp_lake, "obt").collect())) == before
    layers.replace_gold(frame.limit(1), tmp_lake, "obt", loaded_at=T0)
    assert read_gold(spark, tmp_lake, "obt").count() == 1


def test_refresh_that_loses_rows_does_not_reach_readers(spark, tmp_lake):
    import uuid

    from strata.specs import DEVICE, SUBSCRIPTION

    clock, database = stepping_clock(T0), "gold_" + uuid.uuid4().hex[:8]
    run_full(spark, tmp_lake, _landings(spark), clock=clock, database=database)

    def stored():
        by_path = [sorted(map(str, read_gold(spark, tmp_lake, n).collect())) for n in layers.GOLD_ORDER]
        by_name = [sorted(map(str, spark.table(f"{database}.{n}").select(*layers.GOLD_SPECS[n].schema.names).collect())) for n in layers.GOLD_ORDER]
        assert by_path == by_name
        return by_path

    before = stored()
    devices, subscriptions = (layers.silver_frame(spark, tmp_lake, f) for f in (DEVICE, SUBSCRIPTION))
    expected = layers.control_totals(devices, subscriptions)
    assert expected == {"obt": 6, "partnerships": 5, "devices_count_by_users": 6, "devices": 6}
    for some in (devices.where("id > 1"), devices.limit(0)):
        done = layers.replace_gold_tables(layers.gold_frames(some, subscriptions), tmp_lake, clock=clock, expected=expected, database=database)
        assert not done.published and stored() == before
    layers.refresh_gold(spark, tmp_lake, clock=clock, database=database, check_totals=True)
    after = stored()
    assert after != before and [len(t) for t in after] == [len(t) for t in before]


def test_rows_of_new_files_are_found_without_shuffling_landing(spark):
    landing = device_frame(spark)
    names = [r[0] for r in landing.select("landing_file").distinct().orderBy("landing_file").collect()]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1b")  # as if landing were large
    try:
        rows = rows_of_files(landing, landing_files(landing).where(F.col("file_path") == names[0]))
        assert "BroadcastHashJoin" in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == landing.where(F.col("landing_file") == names[0]).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
