"""Physical-plan checks: pruned scans, no Python on rows in hot paths, no global window on users."""

import contextlib
import io
import re

from strata.jobs import gold, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_ranking_reads_one_column_and_windows_the_histogram(spark, small_dir):
    plan = _plan(gold.device_ranking(spark, small_dir))
    schemas = set(re.findall(r"ReadSchema: (struct<[^,\s]*>)", plan))
    assert schemas == {"struct<user_id:bigint>"}
    assert "Python" not in plan
    # The only window is the running sum over the histogram of counts.
    window = re.search(r"Window \[[^\n]*", plan)
    assert window and "_groups" in window.group(0)


def test_hot_paths_have_no_python(spark, small_dir):
    for job in (reports.obt_by_plan_and_platform, reports.latest_device_state,
                reports.daily_active_devices_by_platform, reports.subscriptions_by_plan_and_status,
                reports.user_platform_mix, reports.exact_duplicate_device_rows):
        plan = _plan(job(spark, small_dir))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, job.__name__


def test_maker_key_udf_runs_on_aggregated_spellings(spark, small_dir):
    plan = _plan(reports.manufacturer_name_normalization(spark, small_dir))
    lines = plan.splitlines()
    udf_at = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    below = lines[udf_at + 1:]
    assert any("HashAggregate" in line for line in below)
    schemas = set(re.findall(r"ReadSchema: (struct<[^,\s]*>)", plan))
    assert schemas == {"struct<manufacturer:string>"}


def test_obt_summary_never_builds_the_pairs(spark, small_dir):
    plan = _plan(reports.obt_by_plan_and_platform(spark, small_dir))
    join = next(line for line in plan.splitlines() if "Join" in line)
    after_join = plan[plan.index(join):]
    # Both join inputs are per-user aggregates.
    assert after_join.count("HashAggregate") >= 4
