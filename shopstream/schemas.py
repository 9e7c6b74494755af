"""Fixed schemas of the order topic, the order payload and the tables."""

from pyspark.sql import types as T

# The eight payload fields of an order message, in wire order.
ORDER_FIELDS = (
    "order_id",
    "user_id",
    "product",
    "category",
    "amount",
    "quantity",
    "status",
    "timestamp",
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Records as a Kafka source delivers them (and as the file-backed topic stores them).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    list(ORDER_SCHEMA.fields)
    + [
        T.StructField("kafka_ingest_time", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("max_order_value", T.DoubleType()),
        T.StructField("total_units_sold", T.LongType()),
    ]
)

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField(
            "operation_parameters",
            T.StructType(
                [
                    T.StructField("output_mode", T.StringType()),
                    T.StructField("query_id", T.StringType()),
                    T.StructField("epoch_id", T.LongType()),
                ]
            ),
        ),
        T.StructField("read_version", T.LongType()),
        T.StructField("isolation_level", T.StringType()),
        T.StructField("is_blind_append", T.BooleanType()),
        T.StructField(
            "operation_metrics",
            T.StructType(
                [
                    T.StructField("num_output_rows", T.LongType()),
                    T.StructField("num_added_files", T.LongType()),
                    T.StructField("num_output_bytes", T.LongType()),
                ]
            ),
        ),
        T.StructField("engine_info", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("min_amount", T.DoubleType()),
        T.StructField("max_amount", T.DoubleType()),
    ]
)

# Later changes of an order's status, sent as events of their own.
STATUS_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("kafka_ingest_time", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "order_messages": TOPIC_SCHEMA,
    "archived_messages": TOPIC_SCHEMA,
    "order_status_events": STATUS_EVENT_SCHEMA,
    "bronze_orders": BRONZE_SCHEMA,
    "silver_windows": SILVER_SCHEMA,
    "bronze_history": HISTORY_SCHEMA,
    "product_catalog": CATALOG_SCHEMA,
}

# Order statuses the shop's producer sends.
ORDER_STATUSES = ("pending", "confirmed", "shipped")

# Name of the order topic.
ORDER_TOPIC = "orders"
