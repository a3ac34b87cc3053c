"""Explicit schemas for the tables the library reads and writes. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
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

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
VECTOR = ArrayType(DOUBLE)


def table(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by ``columns`` as nullable fields."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def with_file_name(schema: StructType) -> StructType:
    """Return the schema with a ``file_name`` column prepended for the source file."""
    return table(StructField("file_name", STRING), *schema)


EVENTS = table(
    timestamp=LONG, visitorid=LONG, event=STRING, itemid=LONG, transactionid=LONG
)
ARRIVALS = table(StructField("arrived_at", LONG), *EVENTS)
PROPERTIES = table(timestamp=LONG, itemid=LONG, property=STRING, value=STRING)
CATEGORIES = table(categoryid=LONG, parentid=LONG)

CLICKSTREAM = "clickstream"
CATALOG = "catalog"
TAXONOMY = "taxonomy"
SOURCE_SCHEMAS = {CLICKSTREAM: EVENTS, CATALOG: PROPERTIES, TAXONOMY: CATEGORIES}

SOURCE_FILE = table(snapshot_id=STRING, source_type=STRING, file_name=STRING)
SOURCE_LINES = table(*SOURCE_FILE, line_no=LONG, line=STRING)
FILE_PART = table(path=STRING, line_count=LONG, size_bytes=LONG, sha256=STRING)
MANIFEST = table(
    *SOURCE_FILE,
    header=STRING,
    row_count=LONG,
    size_bytes=LONG,
    parts=ArrayType(FILE_PART),
)
INGESTION_LOG = table(
    *SOURCE_FILE, outcome=STRING, row_count=LONG, latest_snapshot=STRING, cause=STRING
)

FEED_PAGE = table(snapshot_id=STRING, page_id=LONG)
FEED_FIELDS = table(
    itemid=LONG, view_count=LONG, popularity_score=DOUBLE, avg_sentiment=DOUBLE
)
FEED_RESPONSES = table(*FEED_PAGE, attempt=INT, status=INT, elapsed_ms=INT, body=STRING)
FEED_RECORDS = table(*FEED_PAGE, StructField("record_no", INT), *FEED_FIELDS)

CLEAN_EVENTS = table(
    *EVENTS, datetime=TIMESTAMP, date=DATE, hour=INT, day_of_week=STRING
)
ITEM_ATTRIBUTES = table(
    itemid=LONG, categoryid=STRING, available=STRING, property_790=STRING
)

_VISITOR_COUNTS = table(
    visitorid=LONG,
    total_events=LONG,
    total_views=LONG,
    total_carts=LONG,
    total_transactions=LONG,
    unique_items_viewed=LONG,
)
VISITOR_FEATURES = table(
    *_VISITOR_COUNTS,
    first_event=TIMESTAMP,
    last_event=TIMESTAMP,
    cart_rate=DOUBLE,
    purchase_rate=DOUBLE,
    session_days=LONG,
)
ITEM_DEMAND = table(
    itemid=LONG,
    total_views=LONG,
    total_carts=LONG,
    total_purchases=LONG,
    unique_visitors=LONG,
    cart_conversion=DOUBLE,
    purchase_conversion=DOUBLE,
)
ITEM_FEATURES = table(*ITEM_DEMAND, *ITEM_ATTRIBUTES[1:])
RATINGS = table(visitorid=LONG, itemid=LONG, implicit_rating=INT)
COOCCURRENCE = table(itemid_a=LONG, itemid_b=LONG, co_view_count=LONG)

VISITOR_FEATURE_LOG = table(
    *_VISITOR_COUNTS,
    cart_rate=DOUBLE,
    purchase_rate=DOUBLE,
    session_days=LONG,
    event_timestamp=TIMESTAMP,
)
ITEM_FEATURE_LOG = table(*ITEM_DEMAND, event_timestamp=TIMESTAMP)
REQUESTS = table(
    request_id=LONG, visitorid=LONG, itemid=LONG, event_timestamp=TIMESTAMP
)

VISITOR_FACTORS = table(visitorid=LONG, factors=VECTOR)
ITEM_FACTORS = table(itemid=LONG, factors=VECTOR)
FACTOR_SIGMAS = table(component=LONG, sigma=DOUBLE)
