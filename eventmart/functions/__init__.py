"""Column expressions: typing of raw text, deterministic keys, hierarchy levels."""

from eventmart.functions.parsing import (
    CSV_NULL_TOKENS,
    parse_decimal,
    parse_integer,
    parse_instant,
)
from eventmart.functions.keys import digest_key, surrogate_key, utc_text
from eventmart.functions.hierarchy import hierarchy_level

__all__ = [
    "CSV_NULL_TOKENS",
    "parse_decimal",
    "parse_integer",
    "parse_instant",
    "digest_key",
    "surrogate_key",
    "utc_text",
    "hierarchy_level",
]
