"""Text helpers for loading loosely typed log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """True when the text is null or the empty string (a run of spaces is not blank)."""
    return text.isNull() | (text == F.lit(""))


def text_to_number(text: Column, data_type: str) -> Column:
    """Convert text to a number type; empty text gives null, unconvertible text gives null.

    A whole number in any spelling ("39", "39.0", "3.9E1") converts to an integer type that holds it. Only digits
    with a sign, point and exponent are numbers: a cast alone also takes "12d", "0x1p3", "NaN" and "Infinity".

    Callers that must tell "unconvertible" from "missing" compare the result with the input:
    a non-blank input whose conversion is null is a type error.
    """
    whole = data_type in ("smallint", "short", "int", "integer", "bigint", "long")
    usual = text.rlike(r"^-?[0-9]+$" if whole else r"^-?[0-9]{1,18}([.][0-9]{1,18})?$")
    # Any other spelling takes a long expression, which a lambda keeps out of the code that each row runs through.
    other = F.get(F.transform(F.array(text), lambda t: _unusual_number(t, data_type)), 0)
    return F.when(text == F.lit(""), F.lit(None).cast(data_type)).when(usual, text.try_cast(data_type)).otherwise(other)


def _unusual_number(text: Column, data_type: str) -> Column:
    plain = text.rlike(r"^[\s0-9.eE+-]*$")
    value = F.when(plain, text.try_cast(data_type))
    if data_type in ("float", "double"):
        value = F.when(F.abs(value) < float("inf"), value)  # too large a number
    if data_type in ("smallint", "short", "int", "integer", "bigint", "long"):
        exact = F.when(plain, text.try_cast("decimal(38,10)"))
        value = F.coalesce(value, F.when(exact == F.floor(exact), exact.try_cast(data_type)))
        # casting text to an integer drops a fraction
        value = F.when(text.contains(".") & (exact != F.floor(exact)), None).otherwise(value)
    return value
