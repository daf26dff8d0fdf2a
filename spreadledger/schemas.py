"""Fixed schemas of the staging snapshots, the landed feeds and the model tables."""

from pyspark.sql import types as T

# Staging snapshots, in column order. Fields of a CSV snapshot bind to these by position.
USER_SNAPSHOT = T.StructType([T.StructField("user_id", T.StringType())])

DEPOSITS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tx_status", T.StringType()),
    ]
)

WITHDRAWALS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("interface", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tx_status", T.StringType()),
    ]
)

USER_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
    ]
)

SNAPSHOTS = {
    "user_snapshot": USER_SNAPSHOT,
    "deposits": DEPOSITS,
    "withdrawals": WITHDRAWALS,
    "user_events": USER_EVENTS,
}

# Declared text lengths of the staging columns (characters).
DECLARED_LENGTHS = {
    "user_snapshot": {"user_id": 32},
    "deposits": {"user_id": 32, "currency": 16, "tx_status": 16},
    "withdrawals": {"user_id": 32, "interface": 16, "currency": 16, "tx_status": 16},
    "user_events": {"user_id": 32, "event_name": 32},
}

# Landed market-data responses: one raw JSON body per poll.
FEED_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("requested_book", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SPREAD_SUBMISSION = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MONITORED_BOOKS = T.StructType(
    [
        T.StructField("book", T.StringType()),
        T.StructField("alert_threshold", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
    ]
)

PRICE_LEVEL = T.StructType(
    [
        T.StructField("book", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)

# A priced quote, as archived and as posted to the collector.
SPREAD_RECORD = T.StructType(
    [
        T.StructField("orderbook_timestamp", T.StringType()),
        T.StructField("book", T.StringType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("spread", T.DoubleType()),
    ]
)

# Archive files hold these columns; the folder names carry the rest.
ARCHIVE_FILE_COLUMNS = ["orderbook_timestamp", "bid", "ask", "spread"]
