"""Column expressions for raw text: decoding, trimming, splitting and number checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from delimited fields: space, tab, carriage return, line feed.
FIELD_WHITESPACE = " \t\r\n"

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. Words ('NA', 'four'), exponents and special values do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# An integer, as used for epoch seconds and tuple counts.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def trim_ws(col: Column) -> Column:
    """Trim spaces, tabs, carriage returns and line feeds from both ends."""
    return F.trim(col, F.lit(FIELD_WHITESPACE))


def utf8_text(col: Column) -> Column:
    """Decode bytes as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(col.cast("string"))


def decimal_or_null(text: Column) -> Column:
    """The number written in ``text`` when it is a plain decimal, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def integer_or_null(text: Column) -> Column:
    """The integer written in ``text`` when it is a plain integer, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def split_spaces_keep_leading(col: Column) -> Column:
    """Split at every single space, keeping leading and inner empty tokens and
    dropping trailing ones.

    ``' a  b  '`` gives ``['', 'a', '', 'b']``; an empty string gives ``['']``;
    a string of only spaces gives ``[]``.
    """
    body = F.rtrim(col)
    return (F.when(col == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, " ", -1)))
