"""JSON messages of the result topic and GeoJSON features for the map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.schema import SCORED_SCHEMA

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_json_object(cols: Sequence[str | Column]) -> Column:
    """One JSON object of the given columns; nulls are written as null."""
    return F.to_json(F.struct(*cols), _JSON_OPTIONS)


def encode_scored(cols: Sequence[str] = SCORED_SCHEMA.fieldNames()) -> Column:
    """A scored record as the result topic's JSON text (lower-case keys)."""
    return to_json_object(list(cols))


# Non-numeric number tokens come back from the parser as quoted text.
_SPECIAL_NUMBERS = {'"NaN"': float("nan"), '"Infinity"': float("inf"), '"-Infinity"': float("-inf")}


def _as_double(raw: Column) -> Column:
    out = None
    for token, number in _SPECIAL_NUMBERS.items():
        out = F.when(raw == F.lit(token), F.lit(number)) if out is None else out.when(raw == F.lit(token), F.lit(number))
    return out.otherwise(raw.try_cast("double"))


def _as_whole(number: Column, type_name: str) -> Column:
    """An integer from an exact decimal without a fraction, such as 625.0."""
    return F.when(number == F.floor(number), number.try_cast(type_name))


def json_tokens(value: str | Column = "value", schema: T.StructType = SCORED_SCHEMA) -> Column:
    """Parse a JSON value by token: numbers as doubles and booleans as such.

    A field is null unless its token has that kind, so the string "625" does not
    pass for a number nor "true" for a boolean.
    """
    kinds = [(f.name, f.dataType if isinstance(f.dataType, (T.BooleanType, T.StringType)) else T.DoubleType()) for f in schema.fields]
    return F.from_json(value, T.StructType([T.StructField(name, kind) for name, kind in kinds]))


def json_text_fields(value: str | Column = "value", schema: T.StructType = SCORED_SCHEMA) -> Column:
    """Parse a JSON object with the integer fields of ``schema`` as exact decimals and
    the others as raw text.

    Null unless the value is one object and nothing else: a mark that is put behind it
    must be found right after it.
    """
    v = F.col(value) if isinstance(value, str) else value
    exact = [T.DecimalType(38, 18) if isinstance(f.dataType, T.IntegralType) else T.StringType() for f in schema.fields]
    fields = T.StructType([T.StructField(f.name, kind) for f, kind in zip(schema.fields, exact)])
    marked = F.concat(F.lit('{"object":'), v, F.lit(',"the object ends here":true}'))
    parsed = F.from_json(marked, T.StructType([T.StructField("object", fields), T.StructField("the object ends here", T.BooleanType())]))
    return F.when(parsed["the object ends here"], parsed["object"])


def typed_record(parsed: Column, tokens: Column, schema: T.StructType = SCORED_SCHEMA) -> Column:
    """Typed struct from the outputs of :func:`json_text_fields` and
    :func:`json_tokens`; null when not an object.

    Keys are case-sensitive.  Integer fields accept numbers with a zero
    fraction (625.0), the bare token NaN reads as NaN, and booleans must be JSON
    booleans.  Each field is converted on its own, so one odd field never
    spoils the rest of the record.
    """
    typed = []
    for field in schema.fields:
        token = tokens.getField(field.name)
        text = parsed.getField(field.name)
        # a string such as "NaN" can pass for a double, but is no number
        dt = field.dataType
        if isinstance(dt, T.IntegralType):
            conv = F.when(token.isNotNull(), _as_whole(text, dt.simpleString()))
        elif isinstance(dt, T.DoubleType):
            conv = _as_double(F.when(token.isNotNull() & text.rlike(r'\A[-0-9"]'), text))
        elif isinstance(dt, T.BooleanType):
            conv = token
        else:
            conv = text.cast(dt)
        typed.append(conv.alias(field.name))
    return F.when(parsed.isNotNull(), F.struct(*typed))


def geojson_point(lon: str | Column, lat: str | Column, properties: Sequence[str | Column]) -> Column:
    """A GeoJSON point feature, coordinates longitude first."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(lo.cast("double"), la.cast("double")).alias("coordinates"),
        ).alias("geometry"),
        F.struct(*properties).alias("properties"),
    )
    return F.to_json(feature, _JSON_OPTIONS)


def decode_records(df: DataFrame, value_col: str = "value", out: str = "rec") -> DataFrame:
    """Add struct column ``out``: the typed record, or null when not a JSON object.

    The JSON text is parsed once in its own projection; the conversions read
    the parsed fields in the next one.
    """
    parsed = df.withColumns({"_json": json_text_fields(value_col), "_tokens": json_tokens(value_col)})
    rec = typed_record(F.col("_json"), F.col("_tokens"))
    # _json is named twice below, so the optimizer keeps the parse in its own
    # projection instead of copying it into every conversion.
    return parsed.withColumn(out, F.when(F.col("_json").isNotNull() | F.col("_json").isNull(), rec)).drop("_json", "_tokens")
