"""Column lists and Spark types shared by every table of a dataset."""

from pyspark.sql import types as T

# The six fields a client sends for one page view.
EVENT_COLUMNS = ["channel_id", "visitor_id", "timestamp", "timezone_offset", "url", "referrer_url"]

# Events as stored: the client fields plus the server arrival time and its UTC day.
STORED_COLUMNS = EVENT_COLUMNS + ["ingest_ts", "ingest_date"]

# Carried events of open visitors, keyed by the run that carried them.
PENDING_COLUMNS = STORED_COLUMNS + ["run_date"]

SESSION_COLUMNS = [
    "channel_id",
    "visitor_id",
    "timezone_offset",
    "start_time",
    "end_time",
    "hit_count",
    "hits",
]
STORED_SESSION_COLUMNS = SESSION_COLUMNS + ["session_date", "run_date"]

HIT_TYPE = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("referrer_url", T.StringType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timezone_offset", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("referrer_url", T.StringType()),
    ]
)

STORED_EVENT_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)

PENDING_SCHEMA = T.StructType(STORED_EVENT_SCHEMA.fields + [T.StructField("run_date", T.DateType())])

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("channel_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("timezone_offset", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("hit_count", T.LongType()),
        T.StructField("hits", T.ArrayType(HIT_TYPE)),
    ]
)

STORED_SESSION_SCHEMA = T.StructType(
    SESSION_SCHEMA.fields
    + [
        T.StructField("session_date", T.DateType()),
        T.StructField("run_date", T.DateType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("raw", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Rejected elements that were mended, and the arrival time their events are stored under.
RECOVERED_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

# The run log as the daily job keeps it: the four columns above plus the
# row balance of the run (NULL for runs logged by other writers).
RUN_LOG_SCHEMA = T.StructType(
    RUN_SCHEMA.fields
    + [
        T.StructField("input_rows", T.LongType()),
        T.StructField("no_time_rows", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("session_hits", T.LongType()),
        T.StructField("pending_rows", T.LongType()),
    ]
)
