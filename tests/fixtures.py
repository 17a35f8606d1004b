"""Small hand-made feeds with nulls, ties, fan-out and date boundaries.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt

from strata.specs import DEVICE, SUBSCRIPTION

ARRIVAL = _dt.datetime(2024, 6, 1, 12, 0, tzinfo=_dt.timezone.utc)


def device_rows():
    # (id, user_id, dt_current_timestamp) -> expected event date in the comment.
    base = [
        (1, 1, 1704067199999),  # 2023-12-31
        (2, 1, 1704067200000),  # 2024-01-01
        (3, 2, 1709164800000),  # 2024-02-29
        (4, 2, -1),  # 1970-01-01: truncation toward zero
        (5, 3, -1000),  # 1969-12-31
        (6, None, None),  # null date
    ]
    rows = []
    for i, user, ts in base:
        rows.append(
            (100 + i, ts, i, f"maker-{i}", f"model-{i}", "ios", f"SN{i}", f"u-{i}", user, 10 + i,
             "landing/device/a.json", ARRIVAL)
        )
    return rows


def subscription_rows():
    base = [(1, 1, "card"), (2, 1, "cash"), (3, 2, "card"), (4, 9, "card"), (5, None, None)]
    return [
        (1717200000000, i, pm, "Monthly", "Basic", "Active", "1 month", f"s-{i}", user,
         "landing/subscription/a.json", ARRIVAL)
        for i, user, pm in base
    ]


LANDING_COLUMNS = ", landing_file string, landed_at timestamp"


def device_frame(spark):
    ddl = ", ".join(f"{n} {t}" for n, t in DEVICE.record) + LANDING_COLUMNS
    return spark.createDataFrame(device_rows(), ddl)


def subscription_frame(spark):
    ddl = ", ".join(f"{n} {t}" for n, t in SUBSCRIPTION.record) + LANDING_COLUMNS
    return spark.createDataFrame(subscription_rows(), ddl)
