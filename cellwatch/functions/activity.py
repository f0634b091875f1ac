"""Activity features of a CDR row: filling, totals, channel sums, rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.schema import CHANNELS, ID_FIELDS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_missing(c: str | Column, integral: bool = False) -> Column:
    """Null and NaN become 0; any other value is unchanged."""
    col = _col(c)
    if integral:
        return F.coalesce(col, F.lit(0))
    return F.nanvl(F.coalesce(col, F.lit(0.0)), F.lit(0.0))


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace null and NaN in the ids and channels by 0; time is left alone."""
    out = df
    for name in ID_FIELDS:
        if name in df.columns:
            out = out.withColumn(name, zero_if_missing(name, integral=True).cast("int"))
    for name in CHANNELS:
        if name in df.columns:
            out = out.withColumn(name, zero_if_missing(name).cast("double"))
    return out


def total_activity(cols: tuple[str, ...] = CHANNELS, fill: bool = True) -> Column:
    """sms_in + sms_out + call_in + call_out + internet, added left to right."""
    terms = [zero_if_missing(c) if fill else F.col(c) for c in cols]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def channel_sums(fill_nan: bool = True) -> dict[str, Column]:
    """SMS, call and internet activity with in and out directions combined.

    With ``fill_nan`` null and NaN count as 0 (stored records); without it only
    null counts as 0 and a NaN stays NaN (decoded result messages).
    """
    def z(name: str) -> Column:
        return zero_if_missing(name) if fill_nan else F.coalesce(F.col(name), F.lit(0.0))

    return {
        "sms": z("sms_in") + z("sms_out"),
        "calls": z("call_in") + z("call_out"),
        "internet": z("internet"),
    }


def round_significant(c: str | Column, digits: int = 3) -> Column:
    """Round to ``digits`` significant digits, halves up, as a number.

    r(x) = floor(x * p + 0.5) / p with p = 10^(digits - 1 - floor(log10(x)));
    0 stays 0 and NaN stays NaN.
    """
    x = _col(c)
    exponent = F.floor(F.log10(x)).cast(T.DoubleType())
    p = F.pow(F.lit(10.0), F.lit(float(digits - 1)) - exponent)
    rounded = F.floor(x * p + F.lit(0.5)).cast(T.DoubleType()) / p
    return F.when(x == 0, F.lit(0.0)).when(F.isnan(x), x).otherwise(rounded)
