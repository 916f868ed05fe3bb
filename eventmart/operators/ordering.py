"""Running aggregates along an ordered key that stay parallel when one key is hot.

A window partitioned by the key alone sends every row of a key to one task,
and AQE cannot split a window partition. Here the window is partitioned by
(key, time bucket) instead, and each bucket's offset comes from a small
per-(key, bucket) summary, itself ordered per key. The summary has one row per
key and bucket, so it stays small when a key holds a large share of the rows.

The ordering column must be unique within a key.

``time_slice`` deals rows by time alone, where they are to be written by date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"

# Rows of the busiest day that one task gets, and the slices of a day, in seconds, to choose from.
SLICE_ROWS = 1_000_000
SLICES = (86_400, 43_200, 21_600, 10_800, 3600, 900, 225, 75, 25, 5, 1)


def slice_seconds(df: DataFrame, time: str | Column, rows: int = SLICE_ROWS) -> int:
    """The longest slice of a day that holds about ``rows`` rows or fewer on the busiest day."""
    days = df.groupBy(F.floor(F.unix_seconds(time) / 86_400).alias("day")).count().where("day IS NOT NULL")
    busiest = days.agg(F.max("count")).first()[0] or 0
    return next((s for s in SLICES if busiest * s <= rows * 86_400), 1)


def time_slice(time: str | Column, seconds: int) -> Column:
    """The number of a time's slice. No slice reaches over midnight UTC.

    Rows repartitioned by it can be grouped by any columns that hold it and be
    written by date without another shuffle: a task has few dates, and a date few tasks.
    """
    return F.floor(F.unix_seconds(time) / seconds)


def _bucket(order: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(order))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    unit: str = "day",
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the key up to and including this one."""
    keys = list(keys)
    d = df.withColumn(_B, _bucket(order, unit))
    inside = Window.partitionBy(*keys, _B).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_in", F.sum(value).over(inside))
    summary = df.withColumn(_B, _bucket(order, unit)).groupBy(*keys, _B).agg(F.sum(value).alias("_tot"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, _B, F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    return d.join(summary, [*keys, _B]).withColumn(out, F.col("_in") + F.col("_off")).drop("_in", "_off", _B)
