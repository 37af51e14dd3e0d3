"""Expressions that parse saved price-feed responses.

A good body is ``{"dataset": {..., "data": [[date, v1, v2, ...], ...]}}``. Bodies are parsed
JVM-side straight into arrays of value texts; a body with an element that is not an array
is parsed again in two steps (rows as raw JSON text, then each row), so one malformed
element cannot void its neighbours. JSON numbers and numeric strings arrive as the same
text, ready for one strict number check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metalstream.functions.numbers import parse_plain_decimal

ENVELOPE = T.StructType([T.StructField("dataset", T.StructType([T.StructField("data", T.ArrayType(T.StringType()))]))])
ROW = T.ArrayType(T.StringType())
ROWS_ENVELOPE = T.StructType([T.StructField("dataset", T.StructType([T.StructField("data", T.ArrayType(ROW))]))])

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Outcomes of one data row (or of a whole response for bad_envelope), in check order.
ACCEPTED = "accepted"
SHORT_ROW = "short_row"
BAD_DATE = "bad_date"
BAD_PRICE = "bad_price"
BAD_ENVELOPE = "bad_envelope"
REJECT_REASONS = (SHORT_ROW, BAD_DATE, BAD_PRICE, BAD_ENVELOPE)


# Only what the JSON standard allows.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(body: Column, envelope: T.StructType) -> Column:
    """The body's envelope; null if the body is not exactly one JSON value.

    The parser ignores text behind a complete value, so the body is read as the first element of an
    array whose last element names the body's own hash. Unless exactly these two are found, the
    body has closed or prolonged the array itself."""
    end = F.xxhash64(body).cast("string")
    text = F.concat(F.lit("["), body, F.lit(',{"end":"'), end, F.lit('"}]'))
    element = T.StructType([*envelope, T.StructField("end", T.StringType())])
    values = F.array(F.struct(F.from_json(text, T.ArrayType(element), STRICT).alias("both"), end.alias("end")))
    whole = lambda v: (F.size(v["both"]) == 2) & (F.get(v["both"], 1)["end"] == v["end"])
    return F.get(F.transform(values, lambda v: F.when(whole(v), F.get(v["both"], 0))), 0)


def envelope_rows(body: Column) -> Column:
    """``dataset.data`` as an array of raw row texts; null for a null, non-JSON or
    data-less body."""
    return _parsed(body, ENVELOPE).getField("dataset").getField("data")


def envelope_values(body: Column) -> Column:
    """``dataset.data`` as an array of rows, each row an array of value texts (null for an
    element that is not an array); null for a null, non-JSON or data-less body.

    Most bodies hold only well-formed rows and are parsed once, straight into arrays of
    strings. Only when that fails (a bad envelope, or one element that is not an array) is
    the body parsed again row by row; the fallback sits in a conditional branch, so Spark
    evaluates it for those bodies alone."""
    direct = _parsed(body, ROWS_ENVELOPE).getField("dataset").getField("data")
    return F.when(direct.isNotNull(), direct).otherwise(F.transform(envelope_rows(body), row_values))


def row_values(row_text: Column) -> Column:
    """The positional values of one row as strings; null when the row is not an array."""
    return F.from_json(row_text, ROW)


def strict_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else null."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def row_outcome(values: Column) -> Column:
    """First failing check of a row, or ``accepted``."""
    return (
        F.when(values.isNull() | (F.size(values) < 3), F.lit(SHORT_ROW))
        .when(strict_date(F.get(values, 0)).isNull(), F.lit(BAD_DATE))
        .when(parse_plain_decimal(F.get(values, 1)).isNull() | parse_plain_decimal(F.get(values, 2)).isNull(), F.lit(BAD_PRICE))
        .otherwise(F.lit(ACCEPTED))
    )
