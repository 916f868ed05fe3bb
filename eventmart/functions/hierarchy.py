"""Flattening of dotted hierarchy codes into fixed levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hierarchy_level(code: Column | str, level: int, sep: str = ".", default: str = "unknown") -> Column:
    """Zero-based ``level`` of a ``sep``-separated code.

    A missing level gives ``default``; an empty piece stays ''. Deeper levels
    are ignored.
    """
    c = F.col(code) if isinstance(code, str) else code
    pieces = F.split(c, "[" + sep + "]", -1)
    return F.coalesce(F.get(pieces, level), F.lit(default))
