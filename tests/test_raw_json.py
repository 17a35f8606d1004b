import json

from strata.sources import raw_json
from strata.specs import DEVICE

# Made-up landing lines: valid objects, an array, blank lines, a cut-short line, a trailing comma,
# escaped and raw non-ASCII text, a text version and an extra nested field.
LINES = [
    '{"id": 1, "user_id": 10, "version": 14, "manufacturer": "\\u00d8resund"}',
    '{"id": 2, "user_id": 11, "version": "14.2", "manufacturer": "Ésterlund"},',
    '[{"id": 3, "user_id": 12}, {"id": 4, "user_id": null, "firmware": {"signed": true, "channel": "beta"}}]',
    "",
    "   ",
    '{"id": 5, "user_id": 13, "model": "cut',
    '{"id": 6, "user_id": 14, "version": "10.0", "tags": ["a", "b"]}',
]


def _frame(spark):
    rows = [("device", "f1", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "feed string, file_path string, line_no int, line string")


def _brute_force(lines):
    objects, corrupt = [], []
    for line in lines:
        if not line.strip():
            continue
        try:
            value = json.loads(line)
        except json.JSONDecodeError:
            corrupt.append(line)
            continue
        objects.extend(value if isinstance(value, list) else [value])
    return objects, corrupt


def test_parse_matches_a_strict_json_parser(spark):
    parsed = raw_json.parse_lines(_frame(spark), DEVICE)
    objects, corrupt = _brute_force(LINES)
    rows = parsed.collect()
    assert sorted(r["_corrupt_record"] for r in rows if r["_corrupt_record"]) == sorted(corrupt)
    good = [r for r in rows if r["_corrupt_record"] is None]
    assert sorted(r["id"] for r in good) == sorted(o["id"] for o in objects)
    by_id = {r["id"]: r for r in good}
    assert by_id[1]["manufacturer"] == "Øresund"
    assert by_id[1]["version"] == "14"  # mixed numbers and text infer as string
    assert by_id[6]["tags"] == ["a", "b"]
    assert by_id[4]["firmware"]["channel"] == "beta"
    # Declared feed columns first in feed order, then other fields by name, then the corrupt text.
    assert parsed.schema.fieldNames() == [
        "id", "manufacturer", "user_id", "version", "firmware", "tags", "_corrupt_record"
    ]


def test_inferred_types(spark):
    objects = raw_json.json_objects(_frame(spark))
    types = {r["field"]: r["data_type"] for r in raw_json.infer_field_types(objects, []).collect()}
    assert types["id"] == "bigint"
    assert types["version"] == "string"
    assert types["firmware"] == "struct<channel:string,signed:boolean>"
    assert types["tags"] == "array<string>"


def test_quarantine_reasons(spark):
    bad = {r["line_no"]: r["reason"] for r in raw_json.quarantine(_frame(spark), DEVICE).collect()}
    # Line 2 has a trailing comma, line 6 is cut short; line 7 holds text for a bigint version.
    assert bad == {2: "malformed", 6: "malformed", 7: "type"}


def test_drift_lists_extra_missing_and_type(spark):
    issues = {(r["field"], r["issue"]) for r in raw_json.drift(_frame(spark), DEVICE).collect()}
    assert ("firmware", "extra") in issues and ("tags", "extra") in issues
    assert ("version", "type") in issues
    assert ("serial_number", "missing") in issues
    assert ("id", "missing") not in issues


def test_raw_batches_append_despite_null_only_fields(spark, tmp_lake):
    import datetime as dt

    import pytest

    from strata.plans.layers import load_raw_lines
    from strata.session import stepping_clock
    from strata.sinks.tables import SchemaMismatch

    clock = stepping_clock(dt.datetime(2025, 1, 1))

    def batch(lines):
        # Made-up raw lines of one landing file.
        rows = [("device", "f", i + 1, line) for i, line in enumerate(lines)]
        return spark.createDataFrame(rows, "feed string, file_path string, line_no int, line string")

    load_raw_lines(batch(['{"id": 1, "version": 3}']), tmp_lake, DEVICE, batch_id=1, clock=clock,
                   operator="t")
    # version is null everywhere in the next batch: it would infer as string on its own.
    load_raw_lines(batch(['{"id": 2, "version": null}']), tmp_lake, DEVICE, batch_id=2, clock=clock,
                   operator="t")
    stored = spark.read.parquet(tmp_lake.bronze(DEVICE))
    assert dict(stored.dtypes)["version"] == "bigint" and stored.count() == 2
    with pytest.raises(SchemaMismatch):
        load_raw_lines(batch(['{"id": 3, "version": "x"}']), tmp_lake, DEVICE, batch_id=3,
                       clock=clock, operator="t")


def test_drifting_files_are_not_appended(spark, tmp_lake):
    from strata.jobs.landing import append_without_drift

    full = {n: None for n in DEVICE.record_names}
    # Made-up files: f-ok has every declared field, f-extra adds a field, f-text has a text id.
    lines = [
        ("device", "f-ok", 1, json.dumps({**full, "id": 1, "user_id": 5})),
        ("device", "f-extra", 1, json.dumps({**full, "id": 2, "firmware": {"signed": True}})),
        ("device", "f-text", 1, json.dumps({**full, "id": "3"})),
    ]
    df = spark.createDataFrame(lines, "feed string, file_path string, line_no int, line string")
    issues = raw_json.drift(df, DEVICE)
    assert {r["file_path"] for r in issues.collect()} == {"f-extra", "f-text"}
    append_without_drift(df, issues, tmp_lake, DEVICE)
    stored = spark.read.parquet(tmp_lake.bronze(DEVICE)).collect()
    assert [(r["id"], r["landing_file"]) for r in stored] == [(1, "f-ok")]


def _made_up(spark, lines):
    rows = [("device", f"f{i}", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed string, file_path string, line_no int, line string")


def test_values_are_kept_as_written(spark):
    # Made-up lines: numbers where others have text, an empty array, a bare number, a repeated key, a field named like a type.
    lines = ['{"v": 14.25}', '{"v": 14.50}', '{"v":1E2}', '{"v": "x"}', "[]", "42", '{"v": "1", "v": "2"}',
             '[{"v": 1.50}, {"f": {"DATE": "monday", "n": 1}}]', '[{"v": "a \\"b\\": 1.50, \\\\"}, 43, null]', '{"d": 2.50, "v": 7}',
             '{"v": "' + "\\u00d8" * 20_000 + '", "d": 1}']
    rows = raw_json.parse_lines(_made_up(spark, lines)).collect()
    texts = ["1.50", "14.25", "14.50", "1E2", "2", "7", 'a "b": 1.50, \\', "x", "Ø" * 20_000]
    assert sorted(r["v"] for r in rows if r["v"]) == sorted(texts)
    assert sorted(r["_corrupt_record"] for r in rows if r["_corrupt_record"]) == ["42", "43", "null"]
    assert [r["f"].asDict() for r in rows if r["f"]] == [{"DATE": "monday", "n": 1}]
    assert sorted(r["d"] for r in rows if r["d"]) == [1.0, 2.5]
    assert len(rows) == 13


def test_numbers_and_truth_values_fit_text_columns(spark):
    from strata.jobs.landing import file_acceptance

    # Made-up lines: what may and what may not stand in a text column, and in a bigint column.
    lines = ['{"model": 5.50}', '{"model": true, "id": null}', '{"model": {"a": 1}}', '{"model": [1]}', '{"id": "5"}', '{"id": 5.5}',
             '{"id": false}', '{"other": 1}', '[{"id": 1}, {"id": 2}]', '{"id": 1},', " "]
    frame = _made_up(spark, lines)
    assert {r["line_no"]: r["reason"] for r in raw_json.quarantine(frame, DEVICE).collect()} == {
        2: "type", 3: "type", 4: "type", 5: "type", 6: "type", 9: "malformed",
    }
    verdict = {r["file_path"]: (r["accepted"], r["rows_added"]) for r in file_acceptance(frame, DEVICE).collect()}
    taken = {"f0": 1, "f1": 1, "f8": 2, "f10": 0}
    assert verdict == {f"f{i}": (f"f{i}" in taken, taken.get(f"f{i}", 0)) for i in range(len(lines))}
    good = raw_json.parse_objects(raw_json.good_lines(frame, DEVICE), DEVICE.record_schema).collect()
    assert {r["model"] for r in good} == {"5.50", "true", None}
