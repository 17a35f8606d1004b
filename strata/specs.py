"""Declared schemas of the two feeds and of the tables built from them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType from (name, simple DDL type) pairs, all nullable."""
    return T.StructType([T.StructField(n, _SIMPLE_TYPES[t], True) for n, t in columns])


# Record columns of each feed, in the order the feed delivers them (alphabetical, as JSON
# schema inference sorts fields).
DEVICE_RECORD = [
    ("build_number", "bigint"),
    ("dt_current_timestamp", "bigint"),
    ("id", "bigint"),
    ("manufacturer", "string"),
    ("model", "string"),
    ("platform", "string"),
    ("serial_number", "string"),
    ("uid", "string"),
    ("user_id", "bigint"),
    ("version", "bigint"),
]

SUBSCRIPTION_RECORD = [
    ("dt_current_timestamp", "bigint"),
    ("id", "bigint"),
    ("payment_method", "string"),
    ("payment_term", "string"),
    ("plan", "string"),
    ("status", "string"),
    ("subscription_term", "string"),
    ("uid", "string"),
    ("user_id", "bigint"),
]

# Columns every landing row carries besides its record: the file it came in and its arrival time.
LANDING_FILE = "landing_file"
LANDED_AT = "landed_at"

BRONZE_LINEAGE = [
    ("bronze_ingestion_time", "timestamp"),
    ("bronze_source_system", "string"),
    ("bronze_schema", "string"),
    ("bronze_user_name", "string"),
    ("bronze_rows_written", "bigint"),
    ("bronze_base_format", "string"),
]

SILVER_LINEAGE = [("silver_ingestion_time", "timestamp")]

# Lineage constants stamped on every bronze row.
SOURCE_SYSTEM = "demo_users"
BASE_FORMAT = "json"


@dataclass(frozen=True)
class FeedSpec:
    """One landing feed: its name, its record columns and where its tables live in the lake."""

    name: str
    table: str
    record: list[tuple[str, str]] = field(hash=False)

    @property
    def record_names(self) -> list[str]:
        return [n for n, _ in self.record]

    @property
    def record_schema(self) -> T.StructType:
        return struct(self.record)

    @property
    def silver_columns(self) -> list[tuple[str, str]]:
        return self.record + BRONZE_LINEAGE + SILVER_LINEAGE


DEVICE = FeedSpec("device", "devices", DEVICE_RECORD)
SUBSCRIPTION = FeedSpec("subscription", "subscriptions", SUBSCRIPTION_RECORD)
FEEDS = {DEVICE.name: DEVICE, SUBSCRIPTION.name: SUBSCRIPTION}


# Gold tables: declared columns (the generated load date last) and partition columns.
GOLD_OBT = [
    ("user_id", "bigint"),
    ("manufacturer", "string"),
    ("model", "string"),
    ("platform", "string"),
    ("version", "bigint"),
    ("build_number", "bigint"),
    ("serial_number", "string"),
    ("payment_method", "string"),
    ("payment_term", "string"),
    ("plan", "string"),
    ("status", "string"),
    ("gold_ingestion_time", "timestamp"),
    ("date", "date"),
]

GOLD_PARTNERSHIPS = [
    ("purchases_per_user_id", "bigint"),
    ("payment_method", "string"),
    ("gold_ingestion_time", "timestamp"),
    ("date", "date"),
]

GOLD_DEVICE_COUNTS = [
    ("user_id", "bigint"),
    ("device_count", "bigint"),
    ("rank", "int"),
    ("gold_ingestion_time", "timestamp"),
    ("date", "date"),
]

GOLD_DEVICES = [
    ("user_id", "bigint"),
    ("manufacturer", "string"),
    ("model", "string"),
    ("platform", "string"),
    ("version", "bigint"),
    ("build_number", "bigint"),
    ("serial_number", "string"),
    ("dt_current", "date"),
    ("year", "int"),
    ("month", "int"),
    ("day", "int"),
    ("bronze_ingestion_time", "timestamp"),
    ("silver_ingestion_time", "timestamp"),
    ("gold_ingestion_time", "timestamp"),
]

# The load date of the three date-partitioned gold tables is generated from the gold load time.
GOLD_DATE_EXPR = "CAST(gold_ingestion_time AS DATE)"
