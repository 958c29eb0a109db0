"""Access-log analytics on Spark: layered tables, incremental and streaming updates, reports and models."""

__version__ = "0.1.0"
