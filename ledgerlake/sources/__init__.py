"""Sources and sinks: declared feed schemas, landing-file readers, the
workbook decoder, and Parquet table storage."""

from ledgerlake.sources.tables import (
    SalesSources,
    checkpoint_root,
    load_sources,
    new_work_dir,
    read_source,
    read_table,
    table_path,
    write_table,
)

__all__ = [
    "SalesSources",
    "checkpoint_root",
    "load_sources",
    "new_work_dir",
    "read_source",
    "read_table",
    "table_path",
    "write_table",
]
