"""Table schemas, typed readers and writers."""

from crashlens.sources.schemas import (
    ACCIDENTS,
    CLEAN_ACCIDENTS_SCHEMA,
    PERSON_FACTS_SCHEMA,
    PERSON_FEED,
    PERSONS,
    RAW_TABLES,
    ROADS,
    SILVER_TABLES,
    VEHICLES,
    TableSpec,
    schema_of,
)
from crashlens.sources.tables import (
    export_shards,
    load_bronze,
    read_delimited,
    read_parquet,
    read_raw,
    read_shards,
    read_silver,
    row_counts,
    table_path,
    write_table,
    write_tables,
)

__all__ = [
    "ACCIDENTS",
    "CLEAN_ACCIDENTS_SCHEMA",
    "PERSONS",
    "PERSON_FACTS_SCHEMA",
    "PERSON_FEED",
    "RAW_TABLES",
    "ROADS",
    "SILVER_TABLES",
    "VEHICLES",
    "TableSpec",
    "export_shards",
    "load_bronze",
    "read_delimited",
    "read_parquet",
    "read_raw",
    "read_shards",
    "read_silver",
    "row_counts",
    "schema_of",
    "table_path",
    "write_table",
    "write_tables",
]
