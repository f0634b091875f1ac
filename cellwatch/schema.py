"""Fixed schemas of the CDR data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Eight fields of a raw CDR line, in file order.
CDR_FIELDS = (
    "square_id",
    "time_ms",
    "country",
    "sms_in",
    "sms_out",
    "call_in",
    "call_out",
    "internet",
)

# Activity channels, in the order they are summed into the total.
CHANNELS = ("sms_in", "sms_out", "call_in", "call_out", "internet")

# Integer identifiers that are filled with zero like the channels.
ID_FIELDS = ("square_id", "country")

CDR_SCHEMA = T.StructType(
    [
        T.StructField("square_id", T.IntegerType(), True),
        T.StructField("time_ms", T.LongType(), True),
        T.StructField("country", T.IntegerType(), True),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in CHANNELS]
)

# A stored CDR row also remembers the daily file it arrived in.
CDR_RECORD_SCHEMA = T.StructType(
    list(CDR_SCHEMA.fields) + [T.StructField("source_file", T.StringType(), True)]
)

# A message on a topic: its position and its text.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("ingest_ts", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# The log of a topic with several partitions, whose offsets count within each.
PARTITIONED_TOPIC_SCHEMA = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("topic_partition", T.IntegerType(), True)])

# A scored record as published on the result topic.
SCORED_FIELDS = (
    "record_id",
    "square_id",
    "time_ms",
    "country",
    "sms_in",
    "sms_out",
    "call_in",
    "call_out",
    "internet",
    "cluster",
    "error",
    "is_anomaly",
)

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("square_id", T.IntegerType(), True),
        T.StructField("time_ms", T.LongType(), True),
        T.StructField("country", T.IntegerType(), True),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in CHANNELS]
    + [
        T.StructField("cluster", T.IntegerType(), True),
        T.StructField("error", T.DoubleType(), True),
        T.StructField("is_anomaly", T.BooleanType(), True),
    ]
)

# A record scored by the detector that was the newest when it arrived.
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("ingest_ts", T.TimestampType(), True),
        T.StructField("square_id", T.IntegerType(), True),
        T.StructField("time_ms", T.LongType(), True),
        T.StructField("country", T.IntegerType(), True),
        T.StructField("total", T.DoubleType(), True),
        T.StructField("hour", T.IntegerType(), True),
        T.StructField("model_id", T.LongType(), True),
        T.StructField("cluster", T.IntegerType(), True),
        T.StructField("error", T.DoubleType(), True),
        T.StructField("is_anomaly", T.BooleanType(), True),
    ]
)

# The record shown on the live map and table.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("record_id", T.LongType(), True),
        T.StructField("square_id", T.IntegerType(), True),
        T.StructField("clock", T.StringType(), True),
        T.StructField("sms", T.DoubleType(), True),
        T.StructField("calls", T.DoubleType(), True),
        T.StructField("internet", T.DoubleType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("is_anomaly", T.BooleanType(), True),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("square_id", T.IntegerType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
    ]
)
