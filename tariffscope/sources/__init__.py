"""Reading and writing: Parquet and CSV files, catalog tables and JDBC databases."""

from tariffscope.sources.tables import (
    BEHAVIOR_ALIASES,
    UsageTables,
    load_usage_tables,
    normalize_columns,
    read_table,
    require_columns,
    resolve_column,
)

__all__ = [
    "BEHAVIOR_ALIASES", "UsageTables", "load_usage_tables", "normalize_columns",
    "read_table", "require_columns", "resolve_column",
]
