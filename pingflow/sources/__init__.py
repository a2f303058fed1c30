"""Reading and writing the ping lake, lookups and daily result files."""

from pingflow.sources.files import (
    backfill,
    read_daily_csv,
    read_table,
    write_daily_csv,
    write_named_daily_csv,
    write_parquet,
    written_days,
)
from pingflow.sources.pings import (
    PING_COLUMNS,
    PING_SCHEMA,
    available_dates,
    canonical_pings,
    read_lookup,
    read_pings,
    table_path,
)

__all__ = [
    "PING_COLUMNS",
    "PING_SCHEMA",
    "available_dates",
    "canonical_pings",
    "backfill",
    "read_daily_csv",
    "read_lookup",
    "read_pings",
    "read_table",
    "table_path",
    "write_daily_csv",
    "write_named_daily_csv",
    "write_parquet",
    "written_days",
]
