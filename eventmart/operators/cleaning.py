"""Typing and cleaning of raw event lines (bronze to silver).

Each step is a narrow, pipelined projection or filter; only ``dedup_rows``
shuffles. All of them keep to Spark built-ins so they fuse into one
whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.keys import UUID_TEXT, pack_hex, unpack_hex
from eventmart.functions.parsing import parse_decimal, parse_instant, parse_integer
from eventmart.operators.ordering import slice_seconds, time_slice

# How each typed column of a raw event line is parsed.
EVENT_TYPES: dict[str, str] = {
    "event_time": "instant",
    "product_id": "integer",
    "category_id": "integer",
    "price": "decimal",
    "user_id": "integer",
}
# Columns a silver row cannot lack.
REQUIRED = ("event_time", "user_id", "product_id")
# Text columns whose NULLs get a default before normalisation.
DEFAULTS = {"brand": "unknown", "category_code": "unknown"}
# Text columns compared without case or surrounding spaces.
NORMALISED = ("event_type", "brand", "category_code", "user_session")

_PARSERS = {"instant": parse_instant, "integer": parse_integer, "decimal": parse_decimal}


def typed(kind: str, c: Column | str) -> Column:
    """The parsed value of ``c`` under the named text shape."""
    return _PARSERS[kind](c)


def stamp_ingestion(df: DataFrame, load_date: dt.date | str, column: str = "ingestion_date") -> DataFrame:
    """Add the load date as a constant date column."""
    return df.withColumn(column, F.lit(str(load_date)).cast("date"))


def cast_columns(df: DataFrame, types: Mapping[str, str] = EVENT_TYPES) -> DataFrame:
    """Type text columns in place; unreadable values become NULL, no row is dropped."""
    present = {c: k for c, k in types.items() if c in df.columns}
    return df.withColumns({c: typed(k, c) for c, k in present.items()})


def fill_defaults(df: DataFrame, values: Mapping[str, str] = DEFAULTS) -> DataFrame:
    """Replace NULLs of the named columns by their defaults."""
    return df.fillna({c: v for c, v in values.items() if c in df.columns})


def require_columns(df: DataFrame, cols: Sequence[str] = REQUIRED) -> DataFrame:
    """Keep rows where every named column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def normalize_text(df: DataFrame, cols: Sequence[str] = NORMALISED) -> DataFrame:
    """Lower-case and strip surrounding spaces; absent columns are skipped."""
    return df.withColumns({c: F.trim(F.lower(F.col(c))) for c in cols if c in df.columns})


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal on all columns, NULL matching NULL.

    A hash aggregate on every column, partially combined before the shuffle,
    so a group of many exact copies shrinks on the map side.
    """
    return df.distinct()


def derive_date(df: DataFrame, time: str = "event_time", column: str = "event_date") -> DataFrame:
    """Calendar date of ``time`` in the session zone (UTC for every job)."""
    return df.withColumn(column, F.to_date(F.col(time)))


def typed_events(df: DataFrame) -> DataFrame:
    """Typed and normalised event lines that have all required columns; repeated lines stay."""
    return df.transform(cast_columns).transform(fill_defaults).transform(require_columns).transform(normalize_text)


def clean_events(df: DataFrame, drop: Sequence[str] = ("ingestion_date", "arrived_at")) -> DataFrame:
    """Raw or bronze event lines to silver rows.

    Type, fill defaults, drop rows missing a required column, normalise text,
    deduplicate whole rows and derive the event date, in that order. Load
    bookkeeping columns are dropped first so that one line loaded twice is one row.
    """
    base = df.drop(*[c for c in drop if c in df.columns])
    return base.transform(typed_events).transform(dedup_rows).transform(derive_date)


def clean_events_by_date(df: DataFrame, drop: Sequence[str] = ("ingestion_date", "arrived_at")) -> DataFrame:
    """The rows of ``clean_events``, dealt so that they can be written by date as they are.

    Equal rows have one time, so dealing rows by slices of time serves both the
    deduplication and the write: every row is shuffled once.
    """
    base = df.drop(*[c for c in drop if c in df.columns])
    piece = time_slice("event_time", slice_seconds(base, typed("instant", "event_time")))
    # Session ids are most of what a row weighs, so they travel as bytes.
    packed = {c: pack_hex(c, UUID_TEXT) for c in base.columns if c == "user_session"}
    dealt = base.transform(typed_events).withColumns({"_slice": piece, **packed}).repartition("_slice")
    rows = dealt.transform(dedup_rows).drop("_slice")
    return rows.withColumns({c: unpack_hex(c, UUID_TEXT) for c in packed}).transform(derive_date)


def rejected_rows(df: DataFrame, types: Mapping[str, str] = EVENT_TYPES, cols: Sequence[str] = REQUIRED) -> DataFrame:
    """Lines, as their original text, whose required typed columns are NULL, with the reason."""
    reason = F.concat_ws(",", *[F.when(typed(types[c], c).isNull(), F.lit(c)) for c in cols])
    return df.withColumn("reason", reason).where(F.col("reason") != "")


def cast_failures(df: DataFrame, types: Mapping[str, str] = EVENT_TYPES) -> DataFrame:
    """Per typed column: NULL texts, texts that do not parse, and the line count, in one scan."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for c, k in types.items():
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c).isNotNull() & typed(k, c).isNull()).alias(f"{c}__bad"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__bad`" for c in types)
    return wide.select(
        F.expr(f"stack({len(types)}, {stack}) as (column_name, null_text, unparseable)"),
        F.col("total"),
    )
