"""Event vocabulary and the schemas of the stored tables.

Times are UTC and typed ``timestamp_ntz``, so no result depends on the session's time zone.
"""

from pyspark.sql.types import (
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

STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()

# The known event types, in the order in which a buyer passes through them.
FUNNEL_STAGES = ("page_view", "click", "add_to_cart", "purchase")

# The fields of an event as the site sends it, and those without which it is unusable.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "timestamp",
)
REQUIRED_FIELDS = ("event_id", "user_id", "timestamp")

# The longest pause within a session, and the columns that identify a dated session.
SESSION_GAP_SECONDS = 1_800
SESSION_KEY = ("user_id", "session_start")


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """The columns of ``bases`` followed by the named ones, all nullable."""
    inherited = [field for base in bases for field in base]
    return StructType(inherited + [StructField(*column) for column in columns.items()])


RAW_EVENT_SCHEMA = build_schema(**dict.fromkeys(EVENT_FIELDS, STRING))
DELIVERY_SCHEMA = build_schema(RAW_EVENT_SCHEMA, landed_at=TIMESTAMP_NTZ)
LANDING_LINE_SCHEMA = build_schema(
    file_name=STRING, line_no=LONG, landed_at=TIMESTAMP_NTZ, line=STRING
)
ERASURE_REQUEST_SCHEMA = build_schema(
    request_id=LONG, user_id=STRING, requested_at=TIMESTAMP_NTZ
)
SILVER_EVENT_SCHEMA = build_schema(
    RAW_EVENT_SCHEMA, event_ts=TIMESTAMP_NTZ, dt=DATE, hour=STRING
)

SESSION_SCHEMA = build_schema(
    user_id=STRING,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    num_events=LONG,
    pages_viewed=LONG,
    converted=INT,
    duration_seconds=LONG,
    dt=DATE,
)
KEYED_SESSION_SCHEMA = build_schema(
    build_schema(derived_session_key=STRING), SESSION_SCHEMA
)
SESSION_FACTS_SCHEMA = build_schema(
    SESSION_SCHEMA, **{f"has_{stage}": BOOLEAN for stage in FUNNEL_STAGES}
)

DAILY_METRICS_SCHEMA = build_schema(
    dt=DATE,
    daily_active_users=LONG,
    total_sessions=LONG,
    avg_session_duration_seconds=DOUBLE,
    avg_pages_per_session=DOUBLE,
    converting_sessions=LONG,
    **{f"sessions_with_{stage}": LONG for stage in FUNNEL_STAGES},
    purchase_conversion_rate=DOUBLE,
)
