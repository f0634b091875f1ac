"""Raw CDR lines: splitting, validating and typing.

A raw message is one tab-separated line with eight fields (square_id, time,
country, sms_in, sms_out, call_in, call_out, internet).  Only the text before
the first line feed counts, without one trailing carriage return.  A line is
accepted when every field passes its rule; otherwise the first failing rule
names the reason:

* ``blank``        - the line is empty;
* ``field_count``  - not exactly eight fields;
* ``no_time``      - the time field is empty;
* ``not_a_number`` - a field is not empty, ``NaN`` (any case) or a finite
  decimal number; or square_id, time or country is not a whole number that
  fits its type.

Empty and ``NaN`` ids and channels count as 0.  Validation uses possessive
regular expressions, so a field thousands of digits long is checked in linear
time, and numbers are converted only after they pass the pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.schema import CDR_FIELDS, CHANNELS

# A finite decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.  Possessive quantifiers never backtrack.
DECIMAL_PATTERN = r"^[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

REJECT_REASONS = ("blank", "field_count", "no_time", "not_a_number")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def first_line(value: str | Column = "value") -> Column:
    """Text before the first line feed, without one trailing carriage return."""
    v = F.col(value) if isinstance(value, str) else value
    line = F.substring_index(F.coalesce(v, F.lit("")), "\n", 1)
    return F.regexp_replace(line, r"\r\z", "")


def is_whole(text: Column) -> Column:
    """Whether a decimal number, as written, has no fraction: exact for any
    number of digits, unlike a test of the rounded double."""
    mantissa = F.regexp_extract(text, r"\A[^eE]*+", 0)
    written = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1)
    beyond = F.when(written == "", 0).when(written.startswith("-"), -(2**62)).otherwise(2**62)  # no bigint: far below or above
    exponent = F.coalesce(written.try_cast("bigint"), beyond)
    fraction = F.rtrim(F.when(mantissa.contains("."), F.substring_index(mantissa, ".", -1)).otherwise(""), F.lit("0"))
    units = F.substring_index(mantissa, ".", 1)
    zeros = F.when(fraction == "", F.length(units) - F.length(F.rtrim(units, F.lit("0")))).otherwise(0)
    scaled = F.length(fraction) - zeros <= exponent
    return text.rlike(r"\A[+-]?[0-9]++\z") | scaled | ~mantissa.rlike("[1-9]")


def split_fields(line: Column) -> Column:
    """Split on tabs, keeping empty fields (including a trailing one)."""
    return F.split(line, "\t", -1)


def classify_lines(df: DataFrame, value_col: str = "value", fill: bool = True) -> DataFrame:
    """Add ``reason`` (null when accepted) and the eight typed CDR columns.

    Typed columns are null on rejected rows; the input columns are kept.  Without
    ``fill``, missing values stay missing: empty fields are null, and so is NaN except
    in a channel.  The
    work is laid out in projections that each compute a value once (field
    text, numeric value, verdict), so no check is repeated per output column.
    """
    keep = [F.col(f"`{c}`") for c in df.columns]
    n = len(CDR_FIELDS)
    line = first_line(value_col)
    a = df.select(*keep, line.alias("_line"))
    b = a.select(*keep, "_line", split_fields(F.col("_line")).alias("_fields"))
    c = b.select(
        *keep,
        "_line",
        F.size("_fields").alias("_n"),
        *[F.get(F.col("_fields"), i).alias(f"_t{i}") for i in range(n)],
    )
    staged = []
    for i, name in enumerate(CDR_FIELDS):
        t = F.col(f"_t{i}")
        staged += [
            (t == F.lit("")).alias(f"_e{i}"),
            (F.lower(t) == F.lit("nan")).alias(f"_nan{i}"),
            F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).alias(f"_d{i}"),
        ]
        if name == "time_ms":
            staged.append(F.when(t.rlike(DECIMAL_PATTERN), is_whole(t)).alias(f"_w{i}"))
            as_long = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,18)")).try_cast("bigint")
            staged.append(as_long.alias("_long"))
        elif name not in CHANNELS:
            staged.append(F.when(t.rlike(DECIMAL_PATTERN), is_whole(t)).alias(f"_w{i}"))
    d = c.select(*keep, "_line", "_n", "_t1", *staged)
    checks = []
    for i, name in enumerate(CDR_FIELDS):
        e, nan, x = F.col(f"_e{i}"), F.col(f"_nan{i}"), F.col(f"_d{i}")
        finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
        whole = finite if name in CHANNELS else finite & F.col(f"_w{i}")
        if name == "time_ms":
            ok, value = whole & F.col("_long").isNotNull(), F.col("_long")
        elif name in CHANNELS:
            ok, value = e | nan | finite, F.when(e, F.lit(0.0 if fill else None)).when(nan, F.lit(0.0 if fill else float("nan"))).otherwise(x)
        else:
            in_range = (x >= F.lit(float(_INT_MIN))) & (x <= F.lit(float(_INT_MAX)))
            ok = e | nan | (whole & in_range)
            value = F.when(e | nan, F.lit(0 if fill else None)).otherwise(x.cast("int"))
        checks += [F.coalesce(ok, F.lit(False)).alias(f"_ok{i}"), value.alias(f"_v{i}")]
    v = d.select(*keep, "_line", "_n", "_t1", *checks)
    all_ok = F.col("_ok0")
    for i in range(1, n):
        all_ok = all_ok & F.col(f"_ok{i}")
    reason = (
        F.when(F.col("_line") == F.lit(""), F.lit("blank"))
        .when(F.col("_n") != F.lit(n), F.lit("field_count"))
        .when(F.col("_t1") == F.lit(""), F.lit("no_time"))
        .when(~all_ok, F.lit("not_a_number"))
    )
    r = v.select(*keep, *[F.col(f"_v{i}") for i in range(n)], reason.alias("reason"))
    accepted = F.col("reason").isNull()
    return r.select(
        *keep,
        "reason",
        *[F.when(accepted, F.col(f"_v{i}")).alias(name) for i, name in enumerate(CDR_FIELDS)],
    )


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, tested after ``df`` is computed.

    A plain ``where`` on ``reason`` would be pushed below the classification
    projections, copying every field check into the filter and the scan.
    Emitting zero or one row per input row keeps the checks computed once.
    """
    keep = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(keep).alias("_keep")).drop("_keep")


def accepted_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Classified rows that became CDR rows."""
    return rows_where(classify_lines(df, value_col), F.col("reason").isNull())


def rejected_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Classified rows that were rejected, with their reason."""
    return rows_where(classify_lines(df, value_col), F.col("reason").isNotNull())
