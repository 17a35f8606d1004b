from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import marts
from strata.operators.joins import deal_rows, hot_keys, skew_join
from strata.operators.ranking import rank_groups_by_count, top_groups_by_rank
from tests.fixtures import device_frame, subscription_frame, subscription_rows


def test_obt_pairs_same_user_and_drops_null_and_unmatched(spark):
    obt = marts.obt(device_frame(spark), subscription_frame(spark))
    users = Counter(r["user_id"] for r in obt.collect())
    assert users == {1: 4, 2: 2}
    assert obt.columns == marts.OBT_COLUMNS


def test_partnerships_counts_rows_with_null_group_largest_first(spark):
    rows = marts.partnerships(subscription_frame(spark)).collect()
    assert {r["payment_method"]: r["purchases_per_user_id"] for r in rows} == {
        "card": 3, "cash": 1, None: 1,
    }
    assert rows[0]["payment_method"] == "card"


def test_device_ranking_ties_share_rank_and_leave_gaps(spark):
    rows = marts.device_count_ranking(device_frame(spark)).collect()
    got = {(r["user_id"], r["device_count"], r["rank"]) for r in rows}
    assert got == {(1, 2, 1), (2, 2, 1), (3, 1, 3), (None, 1, 3)}


def test_gold_devices_dates_and_parts(spark):
    rows = marts.gold_devices(
        device_frame(spark).withColumns(
            {"bronze_ingestion_time": F.current_timestamp(), "silver_ingestion_time": F.current_timestamp()}
        )
    ).collect()
    by_build = {r["build_number"]: r for r in rows}
    assert str(by_build[101]["dt_current"]) == "2023-12-31"
    assert (by_build[104]["year"], by_build[104]["month"], by_build[104]["day"]) == (1970, 1, 1)
    assert str(by_build[105]["dt_current"]) == "1969-12-31"
    assert by_build[106]["dt_current"] is None and by_build[106]["year"] is None


def test_distinct_event_dates_keeps_null_once(spark):
    dates = {r[0] for r in marts.distinct_event_dates(device_frame(spark)).collect()}
    assert None in dates and len(dates) == 6


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(0, 12)), min_size=1, max_size=80))
def test_histogram_rank_equals_sql_rank(spark, users):
    df = spark.createDataFrame([(u,) for u in users], "user_id bigint")
    counts = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("device_count"))
    ours = {(r[0], r[1], r[2]) for r in rank_groups_by_count(counts, "device_count").collect()}
    window = Window.orderBy(F.desc("device_count"))
    theirs = {
        (r[0], r[1], r[2])
        for r in counts.select("user_id", "device_count", F.rank().over(window)).collect()
    }
    assert ours == theirs
    top = top_groups_by_rank(counts, "device_count", 2).collect()
    assert {(r[0], r[1], r[2]) for r in top} == {t for t in theirs if t[2] <= 2}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.sampled_from([None, 1, 2, 3, 7]), st.integers(0, 3)), max_size=60),
    st.lists(st.tuples(st.sampled_from([None, 1, 2, 5, 7]), st.integers(0, 3)), max_size=30),
)
def test_salted_join_equals_plain_join(spark, left, right):
    a = spark.createDataFrame(left, "k bigint, x bigint")
    b = spark.createDataFrame(right, "k bigint, y bigint")
    plain = Counter(tuple(r) for r in a.join(b, "k").select("k", "x", "y").collect())
    salted = Counter(tuple(r) for r in skew_join(a, b, "k", rows_per_split=2).collect())
    assert salted == plain


def test_join_deals_repeated_devices_and_heavy_subscribers_over_tasks(spark):
    # made-up rows: user 1 has one device that reports often, user 2 many subscription rows
    devices = [(1, "phone", t) for t in range(400)] + [(2, "tablet", 0), (3, "phone", 0), (None, "phone", 0)]
    plans = [(1, "basic", 0), (1, "plus", 1)] + [(2, "basic", t) for t in range(300)] + [(4, "plus", 0)]
    a = spark.createDataFrame(devices, "user_id bigint, model string, time int")
    b = spark.createDataFrame(plans, "user_id bigint, plan string, time int")
    hot = hot_keys(a, b, "user_id", rows_per_split=50)
    grid = {r["user_id"]: (r["_lines"], r["_columns"]) for r in hot.collect()}
    assert grid.keys() == {1, 2} and grid[1][0] >= 8 and grid[2][1] >= 6
    left = deal_rows(a, hot, "user_id", ("_line", "_lines"), ("_column", "_columns"))
    assert left.where("user_id = 1").select("_line").distinct().count() == grid[1][0]
    joined = skew_join(a, b, "user_id", spread_by=("time",), rows_per_split=50)
    plain = a.drop("time").join(b.drop("time"), "user_id")
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, plain.collect()))
    tasks = joined.where("user_id = 1").select(F.spark_partition_id().alias("task")).collect()
    assert len({r["task"] for r in tasks}) > 1  # few bytes to read, but many pairs to make


def test_of_tied_subscription_records_the_greatest_plan_counts(spark, tmp_path):
    from strata.jobs.reports import subscriptions_by_plan_and_status

    rows = subscription_rows()
    tied = [list(rows[0]), list(rows[0])]  # made up: one id whose two latest rows differ
    (tied[0][2], tied[0][4], tied[0][5]), (tied[1][2], tied[1][4], tied[1][5]) = ("z", "Basic", "Idle"), ("a", "Plus", "Active")
    frame = spark.createDataFrame([tuple(r) for r in tied], subscription_frame(spark).schema)
    frame.write.parquet(str(tmp_path / "subscription_feed.parquet"))
    device_frame(spark).write.parquet(str(tmp_path / "device_feed.parquet"))
    assert [tuple(r) for r in subscriptions_by_plan_and_status(spark, str(tmp_path)).collect()] == [("Plus", "Active", 1)]
