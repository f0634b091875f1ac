"""Row-level preparation jobs over stored CDR rows: filling, features, time
labels, display values, locations and a repeatable preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.activity import channel_sums, fill_missing as fill_columns, round_significant as round3
from cellwatch.functions.features import feature_vector as pack_features
from cellwatch.functions.features import with_features
from cellwatch.functions.time import clock_label as clock_expr
from cellwatch.functions.time import utc_hour as hour_expr
from cellwatch.operators.location import attach_location as join_location
from cellwatch.plans.oracle_sql import FEATURE_ROWS, UNIQUE_CELLS
from cellwatch.schema import CDR_FIELDS
from cellwatch.sources import tables

RECORD_COLUMNS = (*CDR_FIELDS, "source_file")


def _fill_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END"


FEATURES_SQL = f"""WITH {FEATURE_ROWS.strip()}
SELECT total, hour FROM feat"""


def cdr_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """total activity and UTC hour of every CDR row with a time."""
    return with_features(tables.cdr_records(spark, data_dir)).select("total", "hour")


FEATURE_PAIRS_SQL = f"""WITH {FEATURE_ROWS.strip()}
SELECT [total, CAST(hour AS DOUBLE)] AS features FROM feat"""


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered pair [total, hour] of every CDR row with a time."""
    return with_features(tables.cdr_records(spark, data_dir)).select(pack_features().alias("features"))


UTC_HOURS_SQL = """SELECT time_ms,
       CAST((((time_ms % 86400000) + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour
FROM cdr_records WHERE time_ms IS NOT NULL"""


def utc_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour of day of every CDR time, independent of the session zone."""
    rows = tables.cdr_records(spark, data_dir).where(F.col("time_ms").isNotNull())
    return rows.select("time_ms", hour_expr("time_ms").alias("hour"))


FILLED_RECORDS_SQL = f"""SELECT COALESCE(square_id, 0) AS square_id, time_ms, COALESCE(country, 0) AS country,
       {_fill_sql('sms_in')} AS sms_in, {_fill_sql('sms_out')} AS sms_out, {_fill_sql('call_in')} AS call_in,
       {_fill_sql('call_out')} AS call_out, {_fill_sql('internet')} AS internet, source_file
FROM cdr_records"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """CDR rows with null and NaN ids and channels set to 0; time untouched."""
    return fill_columns(tables.cdr_records(spark, data_dir)).select(*RECORD_COLUMNS)


CHANNEL_TOTALS_SQL = f"""SELECT square_id, time_ms,
       {_fill_sql('sms_in')} + {_fill_sql('sms_out')} AS sms,
       {_fill_sql('call_in')} + {_fill_sql('call_out')} AS calls,
       {_fill_sql('internet')} AS internet
FROM cdr_records"""


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMS, call and internet activity with both directions combined."""
    sums = channel_sums(fill_nan=True)
    return tables.cdr_records(spark, data_dir).select(
        "square_id", "time_ms", sums["sms"].alias("sms"), sums["calls"].alias("calls"), sums["internet"].alias("internet")
    )


CLOCK_LABELS_SQL = """SELECT time_ms,
       lpad(CAST(((time_ms % 86400000 + 86400000) % 86400000) // 3600000 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(((time_ms % 3600000 + 3600000) % 3600000) // 60000 AS VARCHAR), 2, '0') AS clock
FROM cdr_records WHERE time_ms IS NOT NULL"""


def clock_label(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Wall-clock HH:mm of every CDR time in ``zone``."""
    rows = tables.cdr_records(spark, data_dir).where(F.col("time_ms").isNotNull())
    return rows.select("time_ms", clock_expr("time_ms", zone).alias("clock"))


def _round_sql(x: str) -> str:
    p = f"pow(10, 2 - floor(log10({x})))"
    return f"CASE WHEN {x} = 0 THEN 0.0 ELSE floor({x} * {p} + 0.5) / {p} END"


ROUNDED_ACTIVITY_SQL = f"""WITH ch AS ({CHANNEL_TOTALS_SQL})
SELECT sms, calls, internet, {_round_sql('sms')} AS sms_3, {_round_sql('calls')} AS calls_3,
       {_round_sql('internet')} AS internet_3
FROM ch"""


def round_significant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel sums and their values to three significant digits."""
    sums = channel_sums(fill_nan=True)
    base = tables.cdr_records(spark, data_dir).select(
        sums["sms"].alias("sms"), sums["calls"].alias("calls"), sums["internet"].alias("internet")
    )
    return base.select(
        "sms", "calls", "internet",
        round3("sms").alias("sms_3"), round3("calls").alias("calls_3"), round3("internet").alias("internet_3"),
    )


_PREVIEW_ORDER = ("source_file", "time_ms", "square_id", "country", "sms_in", "sms_out", "call_in", "call_out", "internet")

FIRST_RECORDS_SQL = f"""SELECT square_id, time_ms, country, sms_in, sms_out, call_in, call_out, internet, source_file
FROM cdr_records
ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in _PREVIEW_ORDER)}
LIMIT 3"""


def preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first n CDR rows in a fixed order (nulls first, NaN after numbers).

    Plans as a per-task top-n and one merge; the table is never fully sorted.
    """
    order = [F.col(c).asc_nulls_first() for c in _PREVIEW_ORDER]
    return tables.cdr_records(spark, data_dir).select(*RECORD_COLUMNS).orderBy(*order).limit(int(n))


LOCATED_RECORDS_SQL = f"""WITH {UNIQUE_CELLS}
SELECT r.square_id, r.time_ms, r.country, r.sms_in, r.sms_out, r.call_in, r.call_out, r.internet, r.source_file,
       c.lat, c.lon
FROM cdr_records r LEFT JOIN cells c ON r.square_id = c.square_id"""


def attach_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CDR row with its cell's latitude and longitude (null if unknown)."""
    rows = tables.cdr_records(spark, data_dir).select(*RECORD_COLUMNS)
    return join_location(rows, tables.grid_cells(spark, data_dir))
