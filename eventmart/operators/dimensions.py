"""Dimensions derived from events: first-seen users and category hierarchies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.hierarchy import hierarchy_level


def first_seen(
    df: DataFrame,
    key: str = "user_id",
    time: str = "event_time",
    ts_column: str = "first_event_ts",
    date_column: str = "first_event_date",
) -> DataFrame:
    """One row per key with its earliest instant and that instant's date.

    ``min`` is combined per task before the shuffle, so a very active key
    costs one partial row per task.
    """
    return (
        df.groupBy(key)
        .agg(F.min(time).alias(ts_column))
        .select(key, F.to_date(ts_column).alias(date_column), ts_column)
    )


def distinct_dimension(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``cols``, NULL as its own value."""
    return df.select(*cols).distinct()


def split_hierarchy(
    df: DataFrame,
    code: str,
    levels: Sequence[str],
    sep: str = ".",
    default: str = "unknown",
) -> DataFrame:
    """Add one column per level of a dotted code (see ``hierarchy_level``)."""
    return df.withColumns({name: hierarchy_level(code, i, sep, default) for i, name in enumerate(levels)})


def category_dimension(silver: DataFrame, key: str = "category_id", code: str = "category_code") -> DataFrame:
    """Distinct (id, code) pairs with the code split into two levels."""
    return split_hierarchy(distinct_dimension(silver, [key, code]), code, ["category_l1", "category_l2"])


def merge_first_seen(
    published: DataFrame,
    events: DataFrame,
    key: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Upsert a first-seen dimension so each key keeps its earliest known instant.

    Published rows and new events are unioned and reduced in one aggregation.
    A key whose published instants are all NULL and that has no event keeps
    NULL and its smallest published date.
    """
    pub = published.select(
        key, F.col("first_event_ts").alias("_ts"), F.col("first_event_date").alias("_date")
    )
    new = events.select(key, F.col(time).alias("_ts"), F.lit(None).cast("date").alias("_date"))
    return (
        pub.unionByName(new)
        .groupBy(key)
        .agg(F.min("_ts").alias("first_event_ts"), F.min("_date").alias("_pub_date"))
        .select(
            key,
            F.coalesce(F.to_date("first_event_ts"), F.col("_pub_date")).alias("first_event_date"),
            "first_event_ts",
        )
    )


def merge_categories(published: DataFrame, built: DataFrame, key: str = "category_id", code: str = "category_code") -> DataFrame:
    """Union a published category dimension with newly built pairs.

    Pairs already published keep their stored levels (origin 'published');
    the rest take the built levels (origin 'new'). Pairs compare NULL-safely.
    """
    cols = [key, code, "category_l1", "category_l2"]
    pub = published.select(*cols).distinct().withColumn("origin", F.lit("published"))
    new = built.select(*cols).withColumn("origin", F.lit("new"))
    pairs = pub.select(key, code)
    fresh = new.join(pairs, (new[key].eqNullSafe(pairs[key])) & (new[code].eqNullSafe(pairs[code])), "left_anti")
    return pub.unionByName(fresh)
