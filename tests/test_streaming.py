"""Streaming jobs on a landing folder the test writes itself (all rows made up)."""

import datetime as dt
import json
import os
from collections import Counter
from functools import partial


from strata.operators.marts import OBT_COLUMNS
from strata.specs import DEVICE, SUBSCRIPTION
from strata.streaming import jobs as S

DAY = 86_400_000
BASE = int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _device(i, user, t, serial="S"):
    return {"build_number": 1, "dt_current_timestamp": t, "id": i, "manufacturer": "m",
            "model": "x", "platform": "ios", "serial_number": serial, "uid": f"u{i}",
            "user_id": user, "version": 1}


def _subscription(i, user):
    return {"dt_current_timestamp": BASE, "id": i, "payment_method": "card", "payment_term": "M",
            "plan": "Basic", "status": "Active", "subscription_term": "1 month", "uid": f"s{i}",
            "user_id": user}


def _write(folder, files):
    """files: list of (name, arrival_ms, [records]) written as JSON lines with mtime = arrival."""
    os.makedirs(folder, exist_ok=True)
    for name, arrival, records in files:
        sub = os.path.join(folder, f"landing_file={name}")
        os.makedirs(sub, exist_ok=True)
        path = os.path.join(sub, "part-0.json")
        with open(path, "w") as f:
            for r in records:
                f.write(json.dumps(r) + "\n")
        os.utime(path, (arrival / 1000, arrival / 1000))
    return folder


DEVICE_FILES = [
    ("d1", BASE + 1000, [_device(1, 10, BASE), _device(1, 10, BASE), _device(2, 11, BASE - 1)]),
    ("d2", BASE + 2000, [_device(3, 10, BASE + 5 * DAY), _device(1, 10, BASE)]),
    ("d3", BASE + 3000, [_device(4, 12, BASE + 3 * DAY - 1), _device(5, 12, BASE + 3 * DAY),
                         _device(6, None, None)]),
]


def test_bronze_stream_loads_every_row_once_and_restarts(spark, tmp_path):
    landing = _write(str(tmp_path / "landing"), DEVICE_FILES)
    bronze, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    S.wait(S.bronze_stream(spark, landing, bronze, ckpt, DEVICE))
    S.wait(S.bronze_stream(spark, landing, bronze, ckpt, DEVICE))  # nothing new: no change
    rows = spark.read.parquet(bronze).collect()
    assert Counter(r["landing_file"] for r in rows) == {"d1": 3, "d2": 2, "d3": 3}
    assert {(r["landing_file"], r["bronze_rows_written"]) for r in rows} == {
        ("d1", 3), ("d2", 2), ("d3", 3)}
    silver = str(tmp_path / "silver")
    S.wait(S.silver_stream(spark, bronze, silver, str(tmp_path / "ckpt2"), DEVICE))
    srows = spark.read.parquet(silver).collect()
    assert len(srows) == 8
    assert all(r["silver_ingestion_time"] >= r["bronze_ingestion_time"] for r in srows)


def test_running_counts_dedup_and_watermark(spark, tmp_path):
    landing = _write(str(tmp_path / "landing"), DEVICE_FILES)
    S.wait(S.running_counts_stream(spark, landing, str(tmp_path / "c"), str(tmp_path / "k1"),
                                   DEVICE, "user_id", "device_count"))
    counts = {r["user_id"]: r["device_count"] for r in
              S.current_counts(spark, str(tmp_path / "c"), "user_id", "bigint", "device_count").collect()}
    assert counts == {10: 4, 11: 1, 12: 2, None: 1}

    S.wait(S.dedup_stream(spark, landing, str(tmp_path / "d"), str(tmp_path / "k2"), DEVICE))
    dedup = spark.read.parquet(str(tmp_path / "d")).collect()
    assert len(dedup) == 6  # record 1 repeats in d1 and again in d2
    first = {r["id"]: r["landed_at"] for r in dedup}
    assert first[1] == dt.datetime.fromtimestamp((BASE + 1000) / 1000, dt.timezone.utc).replace(tzinfo=None)

    S.wait(S.watermarked_daily_counts_stream(
        spark, landing, str(tmp_path / "w"), str(tmp_path / "late"), str(tmp_path / "p"),
        str(tmp_path / "k3"), DEVICE))
    days = {str(r["event_date"]): r["rows"] for r in S.daily_counts(spark, str(tmp_path / "w")).collect()}
    # After d2 the watermark is BASE + 3 days: the row 1 ms earlier is dropped, the one at it kept.
    assert days == {"2024-02-29": 1, "2024-03-01": 2 + 1, "2024-03-06": 1, "2024-03-04": 1}


def test_stream_join_emits_each_pair_once(spark, tmp_path):
    devices = _write(str(tmp_path / "dev"), DEVICE_FILES)
    subs = _write(str(tmp_path / "sub"), [
        ("s1", BASE + 500, [_subscription(1, 10), _subscription(2, 12)]),
        ("s2", BASE + 2500, [_subscription(3, 10), _subscription(4, None)]),
    ])
    out = str(tmp_path / "obt")
    S.wait(S.obt_stream(spark, devices, subs, DEVICE, SUBSCRIPTION, out, str(tmp_path / "k")))
    got = Counter(r["user_id"] for r in spark.read.parquet(out).select(*OBT_COLUMNS).collect())
    assert got == {10: 4 * 2, 12: 2 * 1}


def test_stream_join_goes_on_after_a_restart_and_deals_out_heavy_users(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "obt", partial(S.obt, rows_per_split=50))
    out, ckpt = str(tmp_path / "obt"), str(tmp_path / "k")
    # made-up reports: user 10 has nearly all rows, and every second report is repeated
    devices = _write(str(tmp_path / "dev"), [("d1", BASE + 1000, [_device(i // 2, 10, BASE + i // 2) for i in range(40)])])
    subs = _write(str(tmp_path / "sub"), [("s1", BASE + 500, [_subscription(i, 10) | {"dt_current_timestamp": BASE + i} for i in range(20)])])

    def join():
        S.wait(S.obt_stream(spark, devices, subs, DEVICE, SUBSCRIPTION, out, ckpt, files_per_trigger=None))
        return Counter(r["user_id"] for r in S.joined_pairs(spark, out, DEVICE, SUBSCRIPTION).collect())

    assert join() == {10: 40 * 20}
    assert len(list((tmp_path / "obt" / "batch_id=0").glob("*.parquet"))) > 1
    _write(devices, [("d2", BASE + 2000, [_device(50, 10, BASE), _device(51, 11, BASE)])])
    _write(subs, [("s2", BASE + 2000, [_subscription(50, 10), _subscription(51, 11), _subscription(52, 12)])])
    assert join() == {10: 41 * 21, 11: 1}
    assert join() == {10: 41 * 21, 11: 1}


def test_compacted_counts_equal_the_full_change_history(spark, tmp_path):
    landing = _write(str(tmp_path / "landing"), DEVICE_FILES)
    changes, snaps = str(tmp_path / "c"), str(tmp_path / "snap")
    S.wait(S.running_counts_stream(spark, landing, changes, str(tmp_path / "k"),
                                   DEVICE, "user_id", "device_count"))
    full = {r["user_id"]: r["device_count"] for r in
            S.current_counts(spark, changes, "user_id", "bigint", "device_count").collect()}
    assert S.compact_counts(spark, changes, snaps, "user_id", "bigint", "device_count") == 1
    more = _write(str(tmp_path / "landing"), [("d4", BASE + 4000, [_device(9, 10, BASE)])])
    S.wait(S.running_counts_stream(spark, more, changes, str(tmp_path / "k"),
                                   DEVICE, "user_id", "device_count"))
    got = {r["user_id"]: r["device_count"] for r in
           S.current_counts(spark, changes, "user_id", "bigint", "device_count", snaps).collect()}
    assert got == {**full, 10: full[10] + 1}


def test_micro_batches_are_cut_by_size(spark, tmp_path, monkeypatch):
    landing = _write(str(tmp_path / "landing"), DEVICE_FILES)
    bronze = str(tmp_path / "bronze")
    monkeypatch.setattr(S, "BYTES_PER_TRIGGER", 1100)  # two of the three files
    S.wait(S.bronze_stream(spark, landing, bronze, str(tmp_path / "k"), DEVICE, files_per_trigger=None))
    rows = spark.read.parquet(bronze).collect()
    assert Counter((r["batch_id"], r["landing_file"]) for r in rows) == {(0, "d1"): 3, (0, "d2"): 2, (1, "d3"): 3}


def test_dedup_keeps_the_first_arrival_however_files_are_grouped(spark, tmp_path):
    # made-up reports: every file repeats those of the file before it and has one more
    files = [(f"f{k}", BASE + 1000 * k, [_device(i, i, BASE) for i in range(k, -1, -1)]) for k in range(12)]
    landing, out, ckpt = _write(str(tmp_path / "landing"), files[:8]), str(tmp_path / "d"), str(tmp_path / "k")
    S.wait(S.dedup_stream(spark, landing, out, ckpt, DEVICE, files_per_trigger=5))
    _write(landing, files[8:])
    S.wait(S.dedup_stream(spark, landing, out, ckpt, DEVICE, files_per_trigger=None))
    got = [(r["id"], r["ms"]) for r in spark.read.parquet(out).selectExpr("id", "unix_millis(landed_at) ms").collect()]
    assert sorted(got) == [(k, BASE + 1000 * k) for k in range(12)]


def test_watermark_is_carried_on_within_a_run_and_over_a_restart(spark, tmp_path, monkeypatch):
    days, late, progress, ckpt = (str(tmp_path / n) for n in ("w", "late", "p", "k"))
    reads = []
    read = S.read_stream_table
    monkeypatch.setattr(S, "read_stream_table", lambda *a: reads.append(a[1]) or read(*a))
    landing = _write(str(tmp_path / "landing"), DEVICE_FILES)
    S.wait(S.watermarked_daily_counts_stream(spark, landing, days, late, progress, ckpt, DEVICE))
    assert len(reads) == 1
    # made-up reports: the greatest time so far is that of the second file, five days after the first
    _write(landing, [("d4", BASE + 4000, [_device(7, 1, BASE + 3 * DAY - 1), _device(8, 1, BASE + 6 * DAY)])])
    S.wait(S.watermarked_daily_counts_stream(spark, landing, days, late, progress, ckpt, DEVICE))
    assert len(reads) == 2
    dropped = {r["batch_id"]: r["late_rows"] for r in spark.read.parquet(late).collect()}
    assert dropped == {0: 0, 1: 0, 2: 1, 3: 1}
    counts = {str(r["event_date"]): r["rows"] for r in S.daily_counts(spark, days).collect()}
    assert counts == {"2024-02-29": 1, "2024-03-01": 3, "2024-03-06": 1, "2024-03-04": 1, "2024-03-07": 1}


def test_landing_files_are_listed_in_few_tasks(spark, tmp_path):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    landing = _write(str(tmp_path / "landing"), DEVICE_FILES)
    spark.conf.unset(name)
    S.landing_stream(spark, landing, DEVICE)
    assert int(spark.conf.get(name)) == 4 * spark.sparkContext.defaultParallelism
    spark.conf.set(name, "7")  # a choice of the session stays
    S.landing_stream(spark, landing, DEVICE)
    assert spark.conf.get(name) == "7"
    spark.conf.unset(name)
