from collections import Counter

from pyspark.sql import functions as F

from strata.jobs import reports
from strata.sources.landing import device_landing
from strata.specs import DEVICE


def test_merging_files_one_by_one_equals_one_merge(spark, small_dir, tmp_path):
    devices = device_landing(spark, small_dir)
    columns = DEVICE.record + [("landed_at", "timestamp")]
    root = str(tmp_path / "state")
    files = [r["landing_file"] for r in
             devices.select("landing_file", "landed_at").distinct().orderBy("landed_at").collect()]
    for f in files:
        reports.merge_state(spark, devices.where(F.col("landing_file") == f), root, columns)
    stepwise = Counter(
        tuple(r) for r in reports.read_state(spark, root, columns).drop("landing_file").collect()
    )
    once = Counter(tuple(r) for r in reports.latest_device_state(spark, small_dir).collect())
    assert stepwise == once
    assert len(once) == devices.where(F.col("id").isNotNull()).select("id").distinct().count()


def test_an_older_record_never_replaces_a_newer_one(spark, tmp_path):
    from tests.fixtures import device_frame

    columns = DEVICE.record + [("landed_at", "timestamp")]
    root = str(tmp_path / "state")
    newer = device_frame(spark).where(F.col("id") == 2)
    older = newer.withColumn("dt_current_timestamp", F.col("dt_current_timestamp") - 1).withColumn(
        "model", F.lit("old"))
    reports.merge_state(spark, newer, root, columns)
    reports.merge_state(spark, older, root, columns)
    assert [r["model"] for r in reports.read_state(spark, root, columns).collect()] == ["model-2"]
