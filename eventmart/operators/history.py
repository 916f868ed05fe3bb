"""Type-2 history of changing attributes (slowly changing dimension, SCD2).

Observations are reduced to one per (key, instant): the greatest tuple of the
tracked attributes in the given comparison order, NULL lowest, so conflicting
events at one instant resolve the same way in any input order. A version starts
at a key's first observation and wherever any tracked attribute differs from
the previous observation, NULL equal to NULL. Neighbour lookups go through
``eventmart.operators.ordering`` so a key holding a large share of the events
is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.keys import surrogate_key
from eventmart.operators.ordering import running_sum

# Tracked product attributes, in the order used to break ties at one instant.
PRODUCT_COMPARE = ("price", "brand", "category_id")
# Column order of the product version table.
PRODUCT_COLUMNS = ("category_id", "brand", "price")


def observations(
    df: DataFrame,
    key: str = "product_id",
    time: str = "event_time",
    compare: Sequence[str] = PRODUCT_COMPARE,
    unit: str | None = None,
) -> DataFrame:
    """One row per (key, instant): the greatest ``compare`` tuple seen at that instant.

    With ``unit`` rows are dealt by key and unit of time, which is kept as
    ``_unit``, so that ``change_points`` needs no second shuffle of them.
    """
    best = F.max(F.struct(*compare)).alias("_best")
    seen, groups = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()), [key, time]
    if unit:
        seen = seen.select(*groups, *compare, F.date_trunc(unit, F.col(time)).alias("_unit")).repartition(key, "_unit")
        groups.append("_unit")
    return seen.groupBy(*groups).agg(best).select(*groups, *[F.col("_best").getField(c).alias(c) for c in compare])


def _beside(obs: DataFrame, instants: DataFrame, key: str, time: str, attrs: Sequence[str], bucket: Sequence[Column]) -> DataFrame:
    both = obs.withColumn("_coming", F.lit(False)).unionByName(instants.withColumn("_coming", F.lit(True)), allowMissingColumns=True)
    ordered = Window.partitionBy(key, *bucket).orderBy(time, "_coming")
    near = both.withColumns({"_prev": F.lag(F.struct("_coming", *attrs)).over(ordered), "_next": F.lead("_coming").over(ordered)})
    # The first and the last of a bucket have no neighbour there, so they stay.
    kept = F.coalesce(F.col("_prev._coming") | F.col("_next"), F.lit(True)) | _changed("_prev", attrs, False)
    return near.where(~F.col("_coming") & kept).select(*obs.columns)


def observations_beside(
    obs: DataFrame,
    instants: DataFrame,
    key: str = "product_id",
    time: str = "event_time",
    attrs: Sequence[str] = PRODUCT_COMPARE,
    unit: str = "week",
) -> DataFrame:
    """The observations that decide the history once observations at ``instants`` (key, time) join them.

    Those are the ones that start a version and those next to an instant or at
    it. Any other repeats the one before it, whatever comes, so leaving it out
    changes no version. As in ``change_points``, keys are first reduced within
    a ``unit`` of time, and only what is left of a key meets in one task.
    """
    instants = instants.select(key, time).where(F.col(key).isNotNull() & F.col(time).isNotNull()).distinct()
    within = _beside(obs, instants, key, time, attrs, [F.date_trunc(unit, F.col(time))])
    return _beside(within, instants, key, time, attrs, [])


def _changed(prev: str, attrs: Sequence[str], null_opens_version: bool) -> Column:
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(prev).getField(a).eqNullSafe(F.col(a))
    change = F.col(prev).isNull() | ~same
    if null_opens_version:
        for a in attrs:
            change = change | F.col(prev).getField(a).isNull()
    return change


def change_points(
    obs: DataFrame,
    key: str = "product_id",
    time: str = "event_time",
    attrs: Sequence[str] = PRODUCT_COMPARE,
    null_opens_version: bool = False,
    unit: str = "day",
    out_time: str = "first_seen",
) -> DataFrame:
    """The observations that start a version, with their attribute values.

    Two passes keep a hot key parallel. First, within each (key, ``unit``)
    bucket, keep the bucket's first observation and every observation that
    differs from the one before it; this window never holds more than one
    bucket of one key. The in-bucket changes are final. A bucket's first
    observation is a change when it differs from the previous survivor of
    its key, whose attributes are those of the last observation of the
    previous bucket; that second window runs over survivors only.
    Observations that were dealt by a unit of time keep to that one.
    """
    bucket = F.col("_unit") if "_unit" in obs.columns else F.date_trunc(unit, F.col(time))
    inside = Window.partitionBy(key, bucket).orderBy(time)
    survivors = obs.withColumn("_prev", F.lag(F.struct(*attrs)).over(inside)).where(
        F.col("_prev").isNull() | _changed("_prev", attrs, null_opens_version)
    )
    across = Window.partitionBy(key).orderBy(time)
    confirmed = survivors.withColumn("_prev2", F.lag(F.struct(*attrs)).over(across)).where(
        F.col("_prev").isNotNull() | _changed("_prev2", attrs, null_opens_version)
    )
    return confirmed.select(key, F.col(time).alias(out_time), *attrs)


def flag_changes(
    obs: DataFrame,
    key: str = "product_id",
    time: str = "event_time",
    attrs: Sequence[str] = PRODUCT_COMPARE,
    null_opens_version: bool = False,
    unit: str = "day",
) -> DataFrame:
    """Add ``_change``: 1 where an observation starts a version, else 0."""
    starts = change_points(obs, key, time, attrs, null_opens_version, unit, out_time=time).select(
        key, time, F.lit(1).alias("_change")
    )
    return obs.join(starts, [key, time], "left").withColumn("_change", F.coalesce(F.col("_change"), F.lit(0)))


def version_numbers(
    obs: DataFrame,
    key: str = "product_id",
    time: str = "event_time",
    attrs: Sequence[str] = PRODUCT_COMPARE,
    null_opens_version: bool = False,
    unit: str = "day",
) -> DataFrame:
    """Number every observation by the run of unchanged attributes it belongs to (1, 2, ...)."""
    flagged = flag_changes(obs, key, time, attrs, null_opens_version, unit)
    numbered = running_sum(flagged, [key], time, "_change", "version_no", unit)
    return numbered.select(key, time, *attrs, F.col("version_no").cast("bigint"))


def collapse_versions(
    numbered: DataFrame,
    key: str = "product_id",
    time: str = "event_time",
    attrs: Sequence[str] = PRODUCT_COMPARE,
) -> DataFrame:
    """One row per (key, version_no) with its attributes, first and last instant and instant count."""
    first = F.min_by(F.struct(*attrs), F.col(time)).alias("_a")
    return (
        numbered.groupBy(key, "version_no")
        .agg(
            first,
            F.min(time).alias("valid_from"),
            F.max(time).alias("last_seen"),
            F.count_distinct(time).alias("observations"),
        )
        .select(
            key, "version_no", *[F.col("_a").getField(a).alias(a) for a in attrs],
            "valid_from", "last_seen", "observations",
        )
    )


def validity_intervals(
    starts: DataFrame,
    key: str = "product_id",
    start: str = "valid_from",
) -> DataFrame:
    """Add ``valid_to``: the next start of the same key, NULL for the last, and ``is_current``.

    Runs over version starts only, one row per version, not per event.
    """
    w = Window.partitionBy(key).orderBy(start)
    return starts.withColumn("valid_to", F.lead(start).over(w)).withColumn("is_current", F.col("valid_to").isNull())


def versions_from_observations(
    obs: DataFrame,
    key: str = "product_id",
    time: str = "event_time",
    compare: Sequence[str] = PRODUCT_COMPARE,
    columns: Sequence[str] = PRODUCT_COLUMNS,
    key_column: str = "product_sk",
    null_opens_version: bool = False,
    unit: str = "day",
) -> DataFrame:
    """Versions with interval, current flag and key from reduced observations."""
    starts = change_points(obs, key, time, compare, null_opens_version, unit, out_time="valid_from")
    versions = validity_intervals(starts, key, "valid_from")
    return versions.select(
        surrogate_key(key, "valid_from").alias(key_column),
        key, *columns, "valid_from", "valid_to", "is_current",
    )


def scd2(
    df: DataFrame,
    key: str = "product_id",
    time: str = "event_time",
    compare: Sequence[str] = PRODUCT_COMPARE,
    columns: Sequence[str] = PRODUCT_COLUMNS,
    key_column: str = "product_sk",
    null_opens_version: bool = False,
    unit: str = "week",
) -> DataFrame:
    """Full type-2 history from events: one row per version with interval, flag and key.

    The key is the XXH64 chain over the key's and ``valid_from``'s text.
    """
    obs = observations(df, key, time, compare, unit)
    return versions_from_observations(obs, key, time, compare, columns, key_column, null_opens_version, unit)


def current_versions(history: DataFrame, key: str = "product_id") -> DataFrame:
    """One row per key: its open version (NULL ``valid_to``) and the key's version count."""
    open_from = F.when(F.col("valid_to").isNull(), F.col("valid_from"))
    version = F.struct("product_sk", "category_id", "brand", "price", "valid_from")
    return (
        history.groupBy(key)
        .agg(F.max_by(version, open_from).alias("_v"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("_v").isNotNull())
        .select(
            key,
            F.col("_v.product_sk").alias("product_sk"),
            F.col("_v.category_id").alias("category_id"),
            F.col("_v.brand").alias("brand"),
            F.col("_v.price").alias("price"),
            F.col("_v.valid_from").alias("current_since"),
            "versions",
        )
    )


def rebuild_intervals(history: DataFrame, key: str = "product_id") -> DataFrame:
    """Recompute ``valid_to`` and ``is_current`` from the starts of each key's rows.

    Exact repeats count once; rows of a key with equal starts share an end.
    """
    rows = history.distinct()
    starts = rows.select(key, "valid_from").distinct()
    ends = validity_intervals(starts, key, "valid_from").drop("is_current")
    return (
        rows.drop("valid_to", "is_current")
        .join(ends, [key, "valid_from"])
        .select(
            "product_sk", key, "category_id", "brand", "price", "valid_from", "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def as_of(history: DataFrame, instant: str) -> DataFrame:
    """Distinct history rows in force at ``instant`` (a UTC timestamp text)."""
    t = F.lit(instant).cast("timestamp")
    return (
        history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
        .select("product_id", "product_sk", "category_id", "brand", "price", "valid_from", "valid_to")
        .distinct()
    )


def merge_history(
    history: DataFrame,
    events: DataFrame,
    key: str = "product_id",
    time: str = "event_time",
    compare: Sequence[str] = PRODUCT_COMPARE,
    columns: Sequence[str] = PRODUCT_COLUMNS,
    unit: str = "day",
) -> DataFrame:
    """Extend a published history with new events.

    Every published version contributes its start as an observation, next to
    the new events; versions are then rebuilt from the combined observations.
    A version that starts where a published one did keeps the smallest
    published key; other versions get the deterministic key.
    """
    hist = history.distinct()
    published_obs = hist.select(key, F.col("valid_from").alias(time), *compare)
    new_obs = events.select(key, time, *compare)
    obs = observations(published_obs.unionByName(new_obs), key, time, compare)
    starts = change_points(obs, key, time, compare, unit=unit, out_time="valid_from")
    versions = validity_intervals(starts, key, "valid_from")
    kept = hist.groupBy(key, "valid_from").agg(F.min("product_sk").alias("_sk"))
    return versions.join(kept, [key, "valid_from"], "left").select(
        F.coalesce(F.col("_sk"), surrogate_key(key, "valid_from")).alias("product_sk"),
        key, *columns, "valid_from", "valid_to", "is_current",
    )


def price_changes(history: DataFrame, key: str = "product_id") -> DataFrame:
    """Versions whose price differs, NULL-safely, from the previous version of the same key."""
    w = Window.partitionBy(key).orderBy("valid_from")
    d = history.select(key, "valid_from", "price").withColumn("_prev", F.lag(F.struct("price")).over(w))
    old = F.col("_prev.price")
    new = F.col("price")
    pct = F.when(old.isNotNull() & new.isNotNull() & (old != 0), 100 * (new - old) / old)
    return d.where(F.col("_prev").isNotNull() & ~old.eqNullSafe(new)).select(
        key, F.col("valid_from").alias("changed_at"), old.alias("old_price"), new.alias("new_price"),
        pct.alias("change_pct"),
    )
