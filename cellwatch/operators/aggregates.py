"""Verdict summaries over scored rows.

All are hash aggregations with partial (map-side) aggregation, so a hot
group - one busy cell, one day - is combined inside each task before the
shuffle and never gathers its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def verdict_summary(scored: DataFrame, by: Sequence[str | Column], extra: Sequence[Column] = (), judged: bool = True) -> DataFrame:
    """rows and anomalies per group, plus any extra aggregates.

    ``judged`` is false for a detector without a threshold: its counts are null.
    """
    anomalies = F.count_if(F.col("is_anomaly")) if judged else F.lit(None)
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), anomalies.cast("bigint").alias("anomalies"), *extra)
