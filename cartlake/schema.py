"""Fixed schemas of the event lake, the raw landed lines and the side tables.

Schemas are declared, never inferred: inference costs a pass over the data
and can turn an id column with a missing value into lossy floats.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine event fields of a monthly file, in file order.
EVENT_FIELDS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# Lake and warehouse rows: the event fields plus the month named by the file.
EVENT_COLUMNS = EVENT_FIELDS + ["source_month"]

# Event types the shop logs.
EVENT_TYPES = ["view", "cart", "remove_from_cart", "purchase"]

TEXT_FIELDS = ["event_type", "category_code", "brand", "user_session"]
INTEGER_FIELDS = ["product_id", "category_id", "user_id"]

EVENT_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("user_id", LongType()),
        StructField("user_session", StringType()),
        StructField("source_month", DateType()),
    ]
)

# One landed line of a delivered archive, every field as text.
RAW_LINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("delivered_at", TimestampType()),
        StructField("line_no", LongType()),
    ]
    + [StructField(name, StringType()) for name in EVENT_FIELDS]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
        StructField("list_price", DoubleType()),
    ]
)

CHURN_LABEL_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("churned", BooleanType()),
        StructField("observed_on", DateType()),
    ]
)
