"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

SOURCE_RECORDS = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_key", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("props", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("score_text", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("deleted", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("external_ref", T.StringType()),
        T.StructField("bits", T.StringType()),
        T.StructField("samples", T.ArrayType(T.DoubleType())),
    ]
)
SOURCE_COLUMNS = [f.name for f in SOURCE_RECORDS.fields]

# The six feature columns of a snapshot, in their written order.
FEATURES = T.StructType(
    [
        T.StructField("item_key", T.LongType()),
        T.StructField("end_month", T.IntegerType()),
        T.StructField("duration_hours", T.DoubleType()),
        T.StructField("prior_count", T.LongType()),
        T.StructField("running_min", T.DoubleType()),
        T.StructField("kind_present", T.StringType()),
    ]
)
FEATURE_COLUMNS = [f.name for f in FEATURES.fields]
# Feature columns other than the key, compared when checking loads and diffs.
FEATURE_VALUE_COLUMNS = FEATURE_COLUMNS[1:]

FEATURE_ROWS = T.StructType([T.StructField("snapshot_key", T.StringType())] + FEATURES.fields)

SERVING_ROWS = T.StructType(
    [T.StructField("table_name", T.StringType())]
    + FEATURES.fields
    + [T.StructField("loaded_at", T.TimestampType())]
)
SERVING_COLUMNS = [f.name for f in SERVING_ROWS.fields]

OBJECT_LISTING = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

PUBLISH_TARGETS = T.StructType(
    [
        T.StructField("main_alias", T.StringType()),
        T.StructField("keyspace", T.StringType()),
        T.StructField("queue_folder", T.StringType()),
        T.StructField("key_columns", T.ArrayType(T.StringType())),
    ]
)

ALIAS_REGISTRY = T.StructType(
    [
        T.StructField("main_alias", T.StringType()),
        T.StructField("working_table_name", T.StringType()),
        T.StructField("next_table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
REGISTRY_COLUMNS = [f.name for f in ALIAS_REGISTRY.fields]

ITEM_PROFILES = T.StructType(
    [
        T.StructField("item_key", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("users", T.LongType()),
        T.StructField("median_amount", T.DoubleType()),
        T.StructField("last_started_at", T.TimestampType()),
    ]
)

PAYLOAD_CHUNKS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("chunk_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TABLES = {
    "source_records": SOURCE_RECORDS,
    "feature_rows": FEATURE_ROWS,
    "serving_rows": SERVING_ROWS,
    "object_listing": OBJECT_LISTING,
    "publish_targets": PUBLISH_TARGETS,
    "alias_registry": ALIAS_REGISTRY,
    "payload_chunks": PAYLOAD_CHUNKS,
}
