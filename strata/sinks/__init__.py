"""Schema-checked, partitioned Parquet tables: declare, append, overwrite, read."""

from strata.sinks.tables import (
    SchemaMismatch,
    TableSpec,
    append,
    declare_table,
    enforce_schema,
    overwrite,
    read_table,
    point_table,
    replace_partitions,
    stored_schema,
    table_exists,
)

__all__ = [
    "SchemaMismatch",
    "TableSpec",
    "append",
    "declare_table",
    "enforce_schema",
    "overwrite",
    "read_table",
    "point_table",
    "replace_partitions",
    "stored_schema",
    "table_exists",
]
