import datetime as dt
import json
import os

from strata.sources.landing import read_json_landing
from strata.specs import DEVICE


def test_json_landing_reader_adds_file_and_arrival(spark, tmp_path):
    # Made-up landing file: two objects, one line holding an array, one cut-short line.
    folder = tmp_path / "landing"
    folder.mkdir()
    path = folder / "dev-1.json"
    rows = [{"id": 1, "user_id": 7, "version": 3}, {"id": 2, "user_id": None}]
    path.write_text(
        json.dumps(rows[0]) + "\n" + json.dumps([rows[1], {"id": 3}]) + "\n" + '{"id": 4, "us' + "\n"
    )
    arrival = dt.datetime(2024, 5, 1, 8, 30, tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (arrival, arrival))
    df = read_json_landing(spark, str(folder / "*.json"))
    got = df.collect()
    assert sorted(r["id"] for r in got if r["id"] is not None) == [1, 2, 3]
    assert sum(1 for r in got if r["_corrupt_record"] is not None) == 1
    assert {r["landing_file"].rsplit("/", 1)[-1] for r in got} == {"dev-1.json"}
    assert {r["landed_at"] for r in got} == {dt.datetime(2024, 5, 1, 8, 30)}


def test_json_landing_reader_with_declared_schema(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.json").write_text(json.dumps({"id": 5, "model": "x", "extra": 1}) + "\n")
    df = read_json_landing(spark, str(folder / "*.json"), DEVICE.record_schema)
    assert df.columns == DEVICE.record_names + ["landing_file", "landed_at"]
    assert df.first()["model"] == "x"


def test_declared_gold_tables_have_partitions_and_generated_date(spark, small_dir):
    from strata.jobs.gold import gold_table_declarations

    rows = gold_table_declarations(spark, small_dir).collect()
    parts = {(r["table_name"], r["column_name"]) for r in rows if r["is_partition"]}
    assert parts == {("obt", "date"), ("partnerships", "date"), ("devices_count_by_users", "date"),
                     ("devices", "year"), ("devices", "month"), ("devices", "day")}
    generated = {r["table_name"] for r in rows if r["generated_as"]}
    assert generated == {"obt", "partnerships", "devices_count_by_users"}
    assert {r["data_type"] for r in rows if r["column_name"] == "rank"} == {"int"}
