"""Result messages to live feed records: decode, combine channels, locate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.activity import channel_sums
from cellwatch.functions.lines import rows_where
from cellwatch.functions.messages import decode_records
from cellwatch.functions.time import clock_label
from cellwatch.operators.location import attach_location

FEED_COLUMNS = (
    "msg_offset", "record_id", "square_id", "clock", "sms", "calls", "internet", "lat", "lon", "is_anomaly",
)


def decode_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep msg_offset and value; add the decoded record struct ``rec``."""
    return decode_records(messages.select("msg_offset", value_col), value_col, "rec")


def decoded_records(messages: DataFrame) -> DataFrame:
    """Typed scored records of the messages whose value is a JSON object."""
    return readable(decode_messages(messages))


def readable(decoded: DataFrame) -> DataFrame:
    """:func:`decoded_records` of messages that :func:`decode_messages` has decoded."""
    return rows_where(decoded, F.col("rec").isNotNull()).select("msg_offset", "rec.*")


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object, unchanged."""
    return unreadable(decode_messages(messages))


def unreadable(decoded: DataFrame) -> DataFrame:
    """:func:`quarantined` for messages that are decoded already."""
    return rows_where(decoded, F.col("rec").isNull()).select("msg_offset", "value")


def feed_records(messages: DataFrame, cells: DataFrame) -> DataFrame:
    """Map-and-table records: clock, combined channels, location and flag.

    A missing or null channel counts as 0 (a NaN stays NaN); the flag is false
    when missing; the location comes from a broadcast of the cell list.
    """
    return located(decode_messages(messages), cells)


def located(decoded: DataFrame, cells: DataFrame) -> DataFrame:
    """:func:`feed_records` of messages that are decoded already."""
    recs = readable(decoded)
    sums = channel_sums(fill_nan=False)
    shaped = recs.select(
        "msg_offset",
        "record_id",
        "square_id",
        clock_label("time_ms", "UTC").alias("clock"),
        sums["sms"].alias("sms"),
        sums["calls"].alias("calls"),
        sums["internet"].alias("internet"),
        F.coalesce(F.col("is_anomaly"), F.lit(False)).alias("is_anomaly"),
    )
    return attach_location(shaped, cells).select(*FEED_COLUMNS)
