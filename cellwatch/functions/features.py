"""The two model features of a CDR row: total activity and UTC hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.functions.activity import fill_missing, total_activity
from cellwatch.functions.time import utc_hour


def with_features(df: DataFrame, time_col: str = "time_ms") -> DataFrame:
    """Drop rows without a time, fill ids and channels with 0, add total and hour."""
    return (
        fill_missing(df.where(F.col(time_col).isNotNull()))
        .withColumn("total", total_activity(fill=False))
        .withColumn("hour", utc_hour(time_col))
    )


def feature_vector(total: str = "total", hour: str = "hour") -> Column:
    """The ordered pair [total, hour] as an array of doubles."""
    return F.array(F.col(total).cast("double"), F.col(hour).cast("double"))
