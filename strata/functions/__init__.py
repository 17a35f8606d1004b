"""Column expressions: event dates, normalised keys and lineage stamps."""

from strata.functions.dates import (
    date_parts,
    epoch_ms_to_date,
    epoch_ms_to_seconds,
    epoch_seconds_to_date,
    timestamp_to_epoch_ms,
    utc_date_of,
)
from strata.functions.keys import manufacturer_key, platform_key, serial_key
from strata.functions.lineage import (
    ingestion_time,
    schema_json,
    stamp_bronze,
    stamp_gold,
    stamp_silver,
)

__all__ = [
    "date_parts",
    "epoch_ms_to_date",
    "epoch_ms_to_seconds",
    "epoch_seconds_to_date",
    "timestamp_to_epoch_ms",
    "utc_date_of",
    "manufacturer_key",
    "platform_key",
    "serial_key",
    "ingestion_time",
    "schema_json",
    "stamp_bronze",
    "stamp_gold",
    "stamp_silver",
]
