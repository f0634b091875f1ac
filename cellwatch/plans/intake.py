"""Jobs over the raw record topic (``cdr_feed``): splitting, validating,
typing, rejecting and numbering raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.functions.lines import accepted_lines, classify_lines, first_line, rejected_lines, split_fields
from cellwatch.operators.indexing import dense_index
from cellwatch.schema import CDR_FIELDS
from cellwatch.sources import tables

RAW_FIELDS_SQL = r"""SELECT msg_offset,
       string_split(regexp_replace(split_part(value, chr(10), 1), chr(13) || '$', ''), chr(9)) AS fields
FROM cdr_feed"""


def _line_checks_sql() -> str:
    names = ("square_id", "time_ms", "country", "sms_in", "sms_out", "call_in", "call_out", "internet")
    num = r"regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    parts, oks, vals = [], [], []
    for i, name in enumerate(names):
        t = f"t{i}"
        d = f"(CASE WHEN {num.format(t=t)} THEN TRY_CAST({t} AS DOUBLE) END)"
        finite = f"({d} IS NOT NULL AND isfinite({d}))"
        whole = f"({finite} AND round({d}) = {d})"
        blank = f"({t} = '' OR lower({t}) = 'nan')"
        parts.append(f"fs[{i + 1}] AS {t}")
        if name == "time_ms":
            oks.append(f"COALESCE({whole} AND abs({d}) < 9.2e18, FALSE)")
            vals.append(f"CAST({d} AS BIGINT) AS {name}")
        elif name in ("square_id", "country"):
            oks.append(f"COALESCE({blank} OR ({whole} AND {d} BETWEEN -2147483648 AND 2147483647), FALSE)")
            vals.append(f"CASE WHEN {blank} THEN 0 ELSE CAST({d} AS INTEGER) END AS {name}")
        else:
            oks.append(f"COALESCE({blank} OR {finite}, FALSE)")
            vals.append(f"CASE WHEN {blank} THEN 0.0 ELSE {d} END AS {name}")
    return f"""lines AS (
  SELECT msg_offset, value, regexp_replace(split_part(value, chr(10), 1), chr(13) || '$', '') AS line
  FROM cdr_feed
),
split AS (SELECT *, string_split(line, chr(9)) AS fs FROM lines),
cells AS (SELECT msg_offset, value, line, len(fs) AS n, {', '.join(parts)} FROM split),
checked AS (
  SELECT *, CASE WHEN line = '' THEN 'blank' WHEN n <> 8 THEN 'field_count' WHEN t1 = '' THEN 'no_time'
                 WHEN NOT ({' AND '.join(oks)}) THEN 'not_a_number' END AS reason
  FROM cells
),
accepted AS (SELECT msg_offset, {', '.join(vals)} FROM checked WHERE reason IS NULL)"""


# Raw lines checked field by field: the accepted rows typed, the rest with a reason.
LINE_CHECKS = _line_checks_sql()

ACCEPTED_LINES_SQL = f"""WITH {LINE_CHECKS}
SELECT msg_offset, square_id, time_ms, country, sms_in, sms_out, call_in, call_out, internet FROM accepted"""

REJECTED_LINES_SQL = f"""WITH {LINE_CHECKS}
SELECT msg_offset, value, reason FROM checked WHERE reason IS NOT NULL"""

REJECT_REASONS_SQL = f"""WITH {LINE_CHECKS}
SELECT reason, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM checked WHERE reason IS NOT NULL GROUP BY reason"""

MESSAGE_COUNTS_SQL = f"""WITH {LINE_CHECKS}
SELECT count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS scored,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM checked"""


def parse_cdr_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw message's first line split into its tab-separated fields."""
    feed = tables.cdr_feed(spark, data_dir)
    return feed.select("msg_offset", split_fields(first_line("value")).alias("fields"))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_lines(tables.cdr_feed(spark, data_dir).select("msg_offset", "value"))


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed CDR rows of the accepted raw messages (empty and NaN count as 0)."""
    feed = tables.cdr_feed(spark, data_dir).select("msg_offset", "value")
    return accepted_lines(feed).select("msg_offset", *CDR_FIELDS)


def reject_cdr_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages that cannot become CDR rows, with the first failing rule."""
    feed = tables.cdr_feed(spark, data_dir).select("msg_offset", "value")
    return rejected_lines(feed).select("msg_offset", "value", "reason")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per reason with their first and last offsets."""
    rejects = reject_cdr_lines(spark, data_dir)
    return rejects.groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def count_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, accepted (scored) and rejected counts in one pass."""
    classified = _classified(spark, data_dir)
    return classified.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("scored"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


MESSAGE_POSITIONS_SQL = "SELECT msg_offset, row_number() OVER (ORDER BY msg_offset) - 1 AS row_index FROM cdr_feed"


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based position of every raw message in offset order."""
    feed = tables.cdr_feed(spark, data_dir).select("msg_offset")
    return dense_index(feed, "msg_offset", "row_index")
