"""Column expressions that read raw text fields safely.

Raw detection files hold every field as text, with padding, junk and
other date formats mixed in.  These expressions turn malformed text into
null instead of failing the job, independent of the session's ANSI setting,
and stay inside Spark's generated code (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firegrid.functions.columns import as_column

# A plain decimal number: optional sign, digits with an optional point and
# fraction, optional exponent.  Surrounding spaces and tabs are allowed.
NUMBER_REGEX = r"^[ \t]*[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?[ \t]*\z"

# An ISO calendar date, exactly yyyy-mm-dd.
ISO_DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_LARGEST_DOUBLE = 1.7976931348623157e308


def parse_number(text) -> Column:
    """Text read as a finite decimal number, else null.

    Leading and trailing spaces and tabs are ignored; anything else that is
    not a plain decimal number (commas, full-width digits, hex, words,
    overflow to infinity) gives null.
    """
    text = as_column(text)
    # Cast first: the stricter pattern check then runs only on text that cast.
    value = F.trim(text, F.lit(" \t")).try_cast("double")
    return F.when(
        value.isNotNull() & text.rlike(NUMBER_REGEX) & (F.abs(value) <= F.lit(_LARGEST_DOUBLE)), value
    )


def parse_iso_date(text) -> Column:
    """Text as a date when it is exactly yyyy-mm-dd and a real calendar day."""
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_REGEX), F.try_to_date(text, "yyyy-MM-dd"))


def key_segment(key, position: int) -> Column:
    """The 1-based ``position``-th '/'-separated segment of an object key, or null."""
    return F.try_element_at(F.split(as_column(key), "/", -1), F.lit(position))


def region_of_key(key="object_key") -> Column:
    """Region of an object key: its second path segment (the region folder)."""
    return key_segment(key, 2)


def window_start_of_key(key="object_key") -> Column:
    """The yyyy-mm-dd date in the file name of an object key, as a date."""
    text = F.regexp_extract(as_column(key), r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$", 1)
    return parse_iso_date(text)


def nan_to_null(column) -> Column:
    """NaN becomes null, so that every statistic treats both as missing."""
    column = as_column(column)
    return F.when(~F.isnan(column), column)
