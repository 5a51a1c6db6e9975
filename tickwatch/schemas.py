"""Schemas shared by batch and streaming jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic record as a broker source returns it; a Parquet folder with these
# columns stands in for a topic.
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# A decoded compact tick; seq gives the market's arrival order.
TICK = StructType([
    StructField("partition", IntegerType()),
    StructField("seq", LongType()),
    StructField("code", StringType()),
    StructField("trade_price", DoubleType()),
    StructField("trade_volume", DoubleType()),
    StructField("raw_timestamp", LongType()),
    StructField("timestamp", TimestampType()),
])

ALERT_COLUMNS = ["code", "seq", "alert_type", "rate", "trade_price",
                 "trade_volume", "raw_timestamp", "timestamp"]

ALERT = StructType([
    StructField("code", StringType()),
    StructField("seq", LongType()),
    StructField("alert_type", StringType()),
    StructField("rate", DoubleType()),
    StructField("trade_price", DoubleType()),
    StructField("trade_volume", DoubleType()),
    StructField("raw_timestamp", LongType()),
    StructField("timestamp", TimestampType()),
])

# Per-market detector state: each list is oldest first, at most N values.
STATE = StructType([
    StructField("price", ArrayType(DoubleType())),
    StructField("volume_history", ArrayType(DoubleType())),
    StructField("volume_baseline", ArrayType(DoubleType())),
])

BASELINE_ROW = StructType([
    StructField("code", StringType()),
    StructField("seq", LongType()),
    StructField("b_count", IntegerType()),
    StructField("b_median", DoubleType()),
    StructField("b_mad", DoubleType()),
    StructField("z", DoubleType()),
    StructField("mean_h", DoubleType()),
    StructField("z_pass", BooleanType()),
    StructField("ratio_pass", BooleanType()),
    StructField("volume_alert", BooleanType()),
])
