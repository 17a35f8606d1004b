"""Gold tables brought up to date from new rows against ones built anew."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from strata.operators import marts
from strata.plans.layers import extend_obt, read_gold, update_gold_counts
from strata.plans.pipeline import run_incremental
from strata.session import stepping_clock
from tests.fixtures import device_frame, subscription_frame

T0 = dt.datetime(2025, 1, 5, 23, 59, tzinfo=dt.timezone.utc)


def _later(frame, name, **changes):
    """The rows of ``frame`` in another landing file, partly changed."""
    return frame.withColumn("landing_file", F.lit(name)).withColumns({k: F.lit(v) for k, v in changes.items()})


def test_extending_equals_building_anew(spark, tmp_lake):
    clock = stepping_clock(T0, dt.timedelta(minutes=5))
    d, s = device_frame(spark), subscription_frame(spark)
    arrivals = [(d, s), (_later(d, "d2", model="new"), s.limit(0)), (d.limit(0), _later(s, "s2", plan="new")),
                (_later(d, "d3", user_id=9), _later(s, "s3", user_id=9))]
    devices, subscriptions, rows = d.limit(0), s.limit(0), Counter()
    for more_d, more_s in arrivals:
        devices, subscriptions = devices.unionByName(more_d), subscriptions.unionByName(more_s)
        landings = {"device": devices, "subscription": subscriptions}
        run_incremental(spark, tmp_lake, landings, clock=clock, extend=True)
        stored = Counter(map(tuple, read_gold(spark, tmp_lake, "obt").collect()))
        assert not rows - stored, "earlier rows keep all their values, the load time too"
        rows = stored
        anew = marts.obt(devices, subscriptions)
        for name, anew in {"obt": anew, "partnerships": marts.partnerships(subscriptions), "devices_count_by_users": marts.device_count_ranking(devices)}.items():
            stored = read_gold(spark, tmp_lake, name).select(*anew.columns)
            assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, anew.collect()))
    assert extend_obt(spark, tmp_lake, clock=clock) is None and update_gold_counts(spark, tmp_lake, clock=clock) == []
    assert len({r[-2] for r in rows}) == 4 and all(r[-1] == r[-2].date() for r in rows)
