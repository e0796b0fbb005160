"""Sources and sinks: declared schemas, typed readers, the table store."""

from sparkfolio.sources.readers import (
    SchemaMismatch,
    check_schema,
    load_csv,
    read_parquet,
    read_raw,
    read_table,
    save_csv,
    table_path,
)
from sparkfolio.sources.store import TableStore

__all__ = ["SchemaMismatch", "check_schema", "load_csv", "read_parquet", "read_raw",
           "read_table", "save_csv", "table_path", "TableStore"]
