"""Schemas for the input tables and layers, and the table names under which layers are published."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
DATE = DateType()
FLAG = BooleanType()

# Placeholder that replaces missing string values during cleansing.
MISSING = "N/A"

# Deduplication key for requests, compared on raw field values.
REQUEST_KEY = ("host", "timestamp", "method")

# Deduplication key for broker messages, which may be delivered more than once.
MESSAGE_KEY = ("feed_partition", "feed_offset")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def only(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def without(schema: StructType, *names: str) -> StructType:
    """Return a schema with the named fields dropped."""
    return StructType([field for field in schema if field.name not in names])


MESSAGE_ID = build_schema(feed_partition=LONG, feed_offset=LONG)
FEED = build_schema(MESSAGE_ID, broker_time=TIME, server_name=TEXT, value=BinaryType())

REQUEST_ID = build_schema(host=TEXT, timestamp=TEXT, method=TEXT)
LINE_FIELDS = build_schema(
    REQUEST_ID, request=TEXT, status_code=TEXT, size=TEXT, referer=TEXT, user_agent=TEXT
)
TYPED_FIELDS = build_schema(
    host=TEXT,
    timestamp=TIME,
    method=TEXT,
    request=TEXT,
    status_code=INT,
    size=DOUBLE,
    referer=TEXT,
    user_agent=TEXT,
    referer_present_y_n=TEXT,
)

RAW = build_schema(build_schema(id=LONG), LINE_FIELDS)
ARRIVALS = build_schema(RAW, batch_no=INT)
CLEANSED = build_schema(build_schema(row_id=LONG), TYPED_FIELDS)
CURATED = without(CLEANSED, "referer")
HOURLY_PER_HOST = build_schema(
    day_hour=TEXT,
    host=TEXT,
    count_of_records=LONG,
    no_get=LONG,
    no_post=LONG,
    no_head=LONG,
)
HOURLY_TOTALS = build_schema(
    day_hour=TEXT, no_of_clients=LONG, no_get=LONG, no_post=LONG, no_head=LONG
)
HOST_LABELS = build_schema(host=TEXT, is_bot=FLAG, holdout=FLAG)
NUMBERED_LINES = build_schema(line_id=LONG, value=TEXT)
LOG_LINES = build_schema(line_id=LONG, source_file=TEXT, value=TEXT)

RAW_TABLE = "rawtable"
CLEANSED_TABLE = "cleansedtable"
CURATED_TABLE = "curatedtable"
PER_HOST_TABLE = "perdevicetable"
TOTALS_TABLE = "acrossdevicetable"

PUBLISHED_TABLES = {
    RAW_TABLE: RAW,
    CLEANSED_TABLE: CLEANSED,
    CURATED_TABLE: CURATED,
    PER_HOST_TABLE: HOURLY_PER_HOST,
    TOTALS_TABLE: HOURLY_TOTALS,
}

# Input tables in a data folder, each stored as NAME.parquet.
INPUT_TABLES = {
    "access_log": LOG_LINES,
    "base_log": NUMBERED_LINES,
    "log_feed": FEED,
    "raw_requests": RAW,
    "raw_arrivals": ARRIVALS,
    "raw_csv": build_schema(line_id=LONG, file_name=TEXT, value=TEXT),
    "cleansed_requests": CLEANSED,
    "host_labels": HOST_LABELS,
    "erasure_requests": build_schema(erasure_id=LONG, host=TEXT),
}
