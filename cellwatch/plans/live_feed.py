"""Jobs over the scored-result topic (``result_messages``): decoding, the
live map's points and the live table's newest rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwatch.functions.activity import round_significant as round3
from cellwatch.functions.messages import geojson_point
from cellwatch.operators.feed import decoded_records, feed_records
from cellwatch.operators.latest import latest_distinct, newest_rows
from cellwatch.sources import tables


def decode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scored records of every result message that is a JSON object."""
    return decoded_records(tables.result_messages(spark, data_dir).select("msg_offset", "value"))


def relay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records of every decodable result message (the relay's output)."""
    messages = tables.result_messages(spark, data_dir).select("msg_offset", "value")
    return feed_records(messages, tables.grid_cells(spark, data_dir))


def _points(feed: DataFrame) -> DataFrame:
    located = feed.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    feature = geojson_point("lon", "lat", [F.col("record_id"), F.col("is_anomaly")])
    return located.select("msg_offset", feature.alias("feature"))


def geojson_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """A GeoJSON point per located feed record, marked normal or anomalous."""
    return _points(relay_records(spark, data_dir))


def map_latest_points(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The live map's n newest located points."""
    return newest_rows(_points(relay_records(spark, data_dir)), "msg_offset", n)


def latest_records(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """The n newest distinct records (each record's newest delivery)."""
    return latest_distinct(relay_records(spark, data_dir), "record_id", "msg_offset", n)


def feed_table_latest(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """The live table: running id, clock and three-digit values of the newest rows.

    id = 1 + the number of feed rows with a smaller offset, i.e. the total
    count minus the row's place from the newest end.
    """
    feed = relay_records(spark, data_dir).select(
        "msg_offset", "clock", "sms", "calls", "internet", "is_anomaly"
    )
    total = feed.count()
    newest = newest_rows(feed, "msg_offset", n)
    place = F.row_number().over(Window.orderBy(F.col("msg_offset").desc()))
    return newest.select(
        (F.lit(total) - place + 1).cast("bigint").alias("id"),
        "msg_offset",
        "clock",
        round3("sms").alias("sms"),
        round3("calls").alias("calls"),
        round3("internet").alias("internet"),
        "is_anomaly",
    )
