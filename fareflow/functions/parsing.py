"""Strict, never-failing conversion of CSV text fields to typed values.

Raw feeds carry padded numbers, stray text in integer columns, impossible
dates and trailing carriage returns. Each converter returns NULL for text
that is not a valid value of its type and never raises, whatever the
session's ANSI setting, so one bad cell cannot stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted spellings, after trimming spaces around the field.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: Column | str) -> Column:
    """Drop one trailing carriage return left by CRLF line endings."""
    return F.regexp_replace(_col(line), "\r$", "")


def blank_to_null(text: Column | str) -> Column:
    """Empty text is a missing value."""
    text = _col(text)
    return F.when(text != "", text)


def parse_int(text: Column | str) -> Column:
    """Whole number (spaces around it allowed) or NULL; out-of-range is NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_double(text: Column | str) -> Column:
    """Decimal or exponent number (spaces around it allowed) or NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_timestamp_ntz(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock time, without spaces around it,
    or NULL, including for impossible dates such as the 30th of February."""
    t = _col(text)
    # A match begins with the 19 characters of the time.
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def parse_as(text: Column | str, data_type: T.DataType) -> Column:
    """Convert text to one of the input types with the rules above; strings
    are kept as written, with empty text as NULL."""
    if isinstance(data_type, T.IntegerType):
        return parse_int(text)
    if isinstance(data_type, T.LongType):
        t = F.trim(_col(text))
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
    if isinstance(data_type, T.DoubleType):
        return parse_double(text)
    if isinstance(data_type, T.TimestampNTZType):
        return parse_timestamp_ntz(text)
    if isinstance(data_type, T.StringType):
        return blank_to_null(text)
    raise TypeError(f"no text parser for {data_type.simpleString()}")
