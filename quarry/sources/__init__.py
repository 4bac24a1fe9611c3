"""Reading and writing: Parquet tables, CSV exports, catalogs and JDBC."""

from quarry.sources.tables import (
    Marketplace,
    RetailStar,
    load_marketplace,
    load_retail_star,
    read_table,
    table_path,
    with_stored_order,
)

__all__ = [
    "Marketplace",
    "RetailStar",
    "load_marketplace",
    "load_retail_star",
    "read_table",
    "table_path",
    "with_stored_order",
]
