"""Declared schemas of every table the lake keeps.

Schemas are fixed and declared, never inferred: readers always pass them so
that empty tables, new partitions and streams agree on column order and type.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*pairs):
    return [StructField(name, dtype, True) for name, dtype in pairs]


# One landed event, as it appears in a landing file.
LANDING_EVENT = StructType(
    _fields(
        ("country", StringType()),
        ("event", StringType()),
        ("player_id", StringType()),
        ("session_id", StringType()),
        ("ts", TimestampType()),
    )
)

# The raw zone: landed columns, audit times, event date (partition) and row key.
RAW_EVENTS = StructType(
    LANDING_EVENT.fields
    + _fields(
        ("DL_INSERT_TS", TimestampType()),
        ("DL_UPDATE_TS", TimestampType()),
        ("EVENT_DATE", DateType()),
        ("UNIQUE_ID_ROW", StringType()),
    )
)

# One row per session; partitioned by the date of its latest event.
SESSIONS = StructType(
    _fields(
        ("country", StringType()),
        ("player_id", StringType()),
        ("session_id", StringType()),
        ("start_ts", TimestampType()),
        ("end_ts", TimestampType()),
        ("session_status", IntegerType()),
        ("DL_INSERT_TS", TimestampType()),
        ("DL_UPDATE_TS", TimestampType()),
        ("EVENT_DATE", DateType()),
    )
)

# Started and completed serving tables share one shape.
SERVING = StructType(
    _fields(
        ("country", StringType()),
        ("player_id", StringType()),
        ("session_id", StringType()),
        ("ts", TimestampType()),
        ("event_date", DateType()),
        ("cs_insert_ts", TimestampType()),
    )
)

# Column order of the start / end feeds that fill the serving tables.
FEED_COLUMNS = ["event_date", "country", "cs_insert_ts", "player_id", "session_id", "ts"]

# One item of a lookup answer.
ENVELOPE_ITEM = StructType(
    _fields(
        ("player_id", StringType()),
        ("session_id", StringType()),
        ("country", StringType()),
        ("ts", TimestampType()),
    )
)

ENVELOPE_ITEMS = ArrayType(ENVELOPE_ITEM, True)

# Requests answered in bulk by the lookup job.
LOOKUP_REQUESTS = StructType(
    [StructField("request_id", LongType(), True)]
    + _fields(
        ("route", StringType()),
        ("player_id", StringType()),
        ("country", StringType()),
    )
    + [StructField("hours", IntegerType(), True), StructField("requested_at", TimestampType(), True)]
)

RAW_PARTITION = "EVENT_DATE"
SESSIONS_PARTITION = "EVENT_DATE"
SERVING_PARTITION = "event_date"

# Keys of the two serving tables: a repeated key replaces the earlier row.
STARTED_KEY = ["session_id", "ts", "country"]
COMPLETED_KEY = ["player_id", "ts"]


def names(schema: StructType) -> list:
    return [f.name for f in schema.fields]


def partition_last(schema: StructType, partition: str) -> StructType:
    """The schema with its partition column moved to the end.

    A file stream over a partitioned directory appends partition values after
    the data columns; declaring the partition column anywhere else makes the
    reader place values under the wrong names once partitions appear.
    """
    rest = [f for f in schema.fields if f.name != partition]
    part = [f for f in schema.fields if f.name == partition]
    return StructType(rest + part)


# Landed events waiting to be loaded, with the file that carried them.
LANDED_EVENTS = StructType(
    LANDING_EVENT.fields
    + _fields(("landing_file", StringType()), ("landed_at", TimestampType()))
)

# Raw text of landing files, one line per row.
LANDING_LINES = StructType(
    [StructField("line_id", LongType(), True)]
    + _fields(("landing_file", StringType()), ("line", StringType()))
)
