"""Declared schemas of the inputs and outputs. Nothing is ever inferred."""

from pyspark.sql import types as T

_STR_MAP = T.MapType(T.StringType(), T.StringType(), True)

# One row per delivery pulled from the broker.
DELIVERY = T.StructType(
    [
        T.StructField("ack_id", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("attributes", _STR_MAP),
        T.StructField("data", T.BinaryType()),
    ]
)

# One row per subscription: where and how its deliveries are landed.
SUBSCRIPTION = T.StructType(
    [
        T.StructField("subscription_id", T.StringType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("topic_id", T.StringType()),
        T.StructField("decompress", T.BooleanType()),
        T.StructField("output_format", T.StringType()),
        T.StructField("memory_quota", T.LongType()),
        T.StructField("flow_control", T.IntegerType()),
        T.StructField("patrol_interval", T.IntegerType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("folder_path", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Tenants admitted per subscription. A subscription with no entries admits everyone.
ALLOWLIST = T.StructType(
    [
        T.StructField("subscription_id", T.StringType()),
        T.StructField("tenant_id", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# Records read back from the older JSON file sink (payload as a Python repr, times as text).
LEGACY_RECORD = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("meta_data", _STR_MAP),
        T.StructField("topic_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("publish_time", T.StringType()),
        T.StructField("publish_date", T.StringType()),
    ]
)

# The seven-field bronze record every accepted message becomes.
RECORD = T.StructType(
    [
        T.StructField("data", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("meta_data", _STR_MAP),
        T.StructField("topic_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("publish_date", T.DateType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD.fields]

# A bronze record plus its route; dead letters keep their raw bytes for replay.
ROUTED_RECORD = T.StructType(
    RECORD.fields
    + [
        T.StructField("route", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_data", T.BinaryType()),
    ]
)

ROUTED_COLUMNS = [f.name for f in ROUTED_RECORD.fields]

# A routed record with its delivery handle, for tables that must tell deliveries apart.
DELIVERED_RECORD = T.StructType([DELIVERY["ack_id"], *ROUTED_RECORD.fields])

# A bronze record with the payload's top-level members as a string map, for table output.
TABLE_RECORD = T.StructType(
    [RECORD.fields[0], T.StructField("data_map", _STR_MAP)] + RECORD.fields[1:]
)

# CSV output: maps become JSON text and bytes become base64, since CSV holds neither.
CSV_RECORD = T.StructType(
    [
        T.StructField("data", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("meta_data_json", T.StringType()),
        T.StructField("topic_id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("publish_date", T.DateType()),
    ]
)

CSV_ROUTED_RECORD = T.StructType(
    CSV_RECORD.fields
    + [
        T.StructField("route", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_base64", T.StringType()),
    ]
)

# Folder levels of every landed file sink.
LAYOUT_COLUMNS = ["topic_id", "subscription_id", "publish_date"]

# Output formats a subscription may name; null means json.
OUTPUT_FORMATS = ("json", "delta", "csv")
