"""Readers and writers for text logs, CSV, Parquet, the catalog, warehouses and tables that are updated in place."""
