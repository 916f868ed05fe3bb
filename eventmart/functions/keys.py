"""Deterministic keys derived from content, identical on every machine and run.

``surrogate_key`` and ``digest_key`` hash text renderings of their inputs, so they require the session time
zone to be UTC (see ``eventmart.session.use_utc``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


# Groups of hex digits in a UUID.
UUID_TEXT = (8, 4, 4, 4, 12)


def utc_text(ts: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' text (seconds precision)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def surrogate_key(*cols: Column | str) -> Column:
    """Signed 64-bit XXH64 chain over the columns' standard text forms.

    The first value is hashed with seed 42 and each later one seeded with the
    previous hash, which is Spark's ``xxhash64`` over several arguments.
    Timestamps render as 'yyyy-MM-dd HH:mm:ss' with any fraction appended.
    """
    return F.xxhash64(*[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def digest_key(*cols: Column | str, sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the values joined by ``sep``."""
    return F.sha2(F.concat_ws(sep, *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]), 256)


def pack_hex(c: Column | str, groups: Sequence[int]) -> Column:
    """Lower-case hex text of this shape as the bytes it stands for, half as long or less, to be shuffled.

    Other text is kept byte by byte and made longer than those, so ``unpack_hex`` gives back any text.
    """
    c = F.col(c) if isinstance(c, str) else c
    shape = r"\A" + "-".join(f"[0-9a-f]{{{n}}}" for n in groups) + r"\z"
    other = F.concat(c.cast("binary"), F.lit(bytes(sum(groups) // 2 + 1)))
    return F.when(c.rlike(shape), F.unhex(F.replace(c, F.lit("-"), F.lit("")))).otherwise(other)


def unpack_hex(c: Column | str, groups: Sequence[int]) -> Column:
    """The text that ``pack_hex`` was given."""
    c = F.col(c) if isinstance(c, str) else c
    size, digits = sum(groups) // 2, F.lower(F.hex(c))
    parts = [F.substring(digits, sum(groups[:i]) + 1, n) for i, n in enumerate(groups)]
    other = F.substring(c, F.lit(1), F.octet_length(c) - (size + 1)).cast("string")
    return F.when(F.octet_length(c) == size, F.concat_ws("-", *parts)).otherwise(other)
