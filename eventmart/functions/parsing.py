"""Strict, never-failing typing of exported text.

Each parser accepts one documented text shape and yields NULL for anything else,
so a bad value never fails a job (Spark's ANSI casts would raise). A regular
expression gates the shape and ``try_cast`` does the conversion, which also
turns impossible values (February 30th, an id beyond 64 bits) into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that CSV exports use for a missing value; compared case-sensitively.
# This is the default NA list of the pandas/PyArrow CSV readers.
CSV_NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# All patterns end in \z, since $ would also match before a final line feed.
# A date and a time, space or 'T' between, optional fraction, then optionally
# ' UTC', 'Z' or a numeric offset such as +02:00.
_INSTANT = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)( UTC|Z|[+-]\d{2}:\d{2})?\z"
# An optional sign followed by digits.
_INTEGER = r"^[+-]?\d+\z"
# A plain decimal number: digits with an optional fraction, no exponent.
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """Text to a timestamp; a missing zone means UTC, whatever the session zone.

    One regular expression checks the shape; the zone suffix is then rewritten
    with plain string functions into an explicit offset for ``try_cast``.
    """
    t = _col(text)
    n = F.length(t)
    body = (
        F.when(t.endswith(" UTC"), F.substring(t, F.lit(1), n - 4))
        .when(t.endswith("Z"), F.substring(t, F.lit(1), n - 1))
        .otherwise(t)
    )
    has_offset = F.substring(t, -6, 1).isin("+", "-") & (F.substring(t, -3, 1) == ":")
    canonical = F.when(has_offset, t).otherwise(F.concat(body, F.lit("+00:00")))
    return F.when(t.rlike(_INSTANT), canonical.try_cast("timestamp"))


def parse_integer(text: Column | str) -> Column:
    """Text to a 64-bit integer when it is an optional sign and digits."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """Text to a double when it is a plain decimal number."""
    t = _col(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))
