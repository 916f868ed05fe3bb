"""Point-in-time joins of events to versioned dimensions.

An event matches a version of the same key when ``valid_from <= time`` and
``time < valid_to`` (or ``valid_to`` is NULL): an event exactly at a boundary
takes the newer version. Events that match nothing are kept with NULL version
columns.

There are four ways to the same rows:

- ``broadcast``: every version is repeated for each day that it covers and that
  has events, and joined on key and day. An event is so compared with the few
  versions of its own day, however many its key has had.
- ``shuffle``: the same, but versions are repeated only for days on which their
  own key has events, and the few days of a key that hold many events are
  salted, so no single task receives a hot key's events.
- ``carry``: events and versions of a key form one stream ordered by time, in
  which the last version is carried forward to the events after it. The stream
  is cut into hours, and each hour starts with the version the ones before it
  left, so a hot key is spread over its hours. It compares nothing, but needs
  versions of a key that don't overlap.
- ``slice``: the same over slices of time that hold about a million events at
  most. Every slice of a key starts with the version in force, so events are
  shuffled only once, and they come out dealt by time, ready to be written by date.

By default versions are broadcast while their bytes are under a checked bound.
Above it they are carried if the caller says that they don't overlap, and
shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.ordering import slice_seconds, time_slice

# Most data broadcast to every task, as bytes of the rows written as JSON.
BROADCAST_MAX_BYTES = 200_000_000
# A day of a key with more events than this is split over SALTS shuffle partitions.
HOT_KEY_EVENTS = 1_000_000
SALTS = 64


def day_number(time: str | Column) -> Column:
    """Whole UTC days since 1970, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / 86_400)


def event_days(events: DataFrame, time: str = "event_time") -> list[int]:
    """The days on which events lie, as day numbers; the calendar bounds their count."""
    days = events.select(day_number(time).alias("day")).distinct().collect()
    return sorted(r.day for r in days if r.day is not None)


def _salted(events: DataFrame, intervals: DataFrame, covered: Callable[[Column], Column], hot_events: int, salts: int) -> tuple[DataFrame, DataFrame]:
    """Events and versions on the days on which both exist, hot days dealt over salts."""
    per_day = events.where(F.col("_day").isNotNull()).groupBy("_key", "_day").count()
    # The calendar bounds the days of a key.
    own_days = per_day.groupBy("_key").agg(F.collect_list("_day").alias("_days"))
    spans = intervals.join(own_days, "_key").withColumn("_day", F.explode(covered(F.col("_days")))).drop("_days")
    # At most total / hot_events days of keys are hot, so their list is broadcast safely.
    hot = per_day.where(F.col("count") > hot_events).select("_key", "_day", F.lit(True).alias("_hot"))
    salt = F.when(F.col("_hot"), F.floor(F.rand() * salts)).otherwise(F.lit(0))
    every = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    on = ["_key", "_day"]
    events = events.join(F.broadcast(hot), on, "left").withColumn("_salt", salt.cast("int")).drop("_hot")
    return events, spans.join(F.broadcast(hot), on, "left").withColumn("_salt", F.explode(every)).drop("_hot")


def _carried(events: DataFrame, intervals: DataFrame, time: str) -> DataFrame:
    """Events (with _key) and the last interval that began by their time, if it still holds."""
    picks = [c for c in intervals.columns if c not in ("_key", "_from", "_to")]
    # Of intervals that begin together, only the one that lasts is ever in force.
    begun = intervals.where(F.col("_key").isNotNull() & (F.col("_to").isNull() | (F.col("_from") < F.col("_to"))))
    begun = begun.select("_key", F.col("_from").alias("_at"), F.struct("_to", *picks).alias("_version"))
    hour = F.floor(F.unix_seconds("_at") / 3600)
    row = F.struct(*[F.col(c) for c in events.columns if c != "_key"])
    stream = events.select("_key", F.col(time).alias("_at"), row.alias("_event")).unionByName(begun, allowMissingColumns=True)
    stream = stream.withColumn("_hour", hour)
    # What each hour of a key leaves to those after it.
    left = stream.groupBy("_key", "_hour").agg(F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_left"))
    before = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    left = left.select("_key", "_hour", F.last("_left", ignorenulls=True).over(before).alias("_carried"))
    # Versions come before events of the same instant.
    so_far = Window.partitionBy("_key", "_hour").orderBy("_at", F.col("_event").isNotNull())
    stream = stream.withColumn("_own", F.last("_version", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    stream, left = stream.where("_event IS NOT NULL").alias("s"), left.alias("l")
    same = F.col("s._key").eqNullSafe(F.col("l._key")) & F.col("s._hour").eqNullSafe(F.col("l._hour"))
    found = stream.join(left, same, "left").withColumn("_last", F.coalesce("_own", "_carried"))
    holds = F.col("_last._to").isNull() | (F.col("s._at") < F.col("_last._to"))
    return found.select("_event.*", *[F.when(holds & F.col("s._at").isNotNull(), F.col(f"_last.{c}")).alias(c) for c in picks])


def _sliced(events: DataFrame, intervals: DataFrame, key: str, time: str) -> DataFrame:
    """Events and the last interval of their key that began by their time, if it still holds."""
    picks = [c for c in intervals.columns if c not in ("_key", "_from", "_to")]
    others = [c for c in events.columns if c not in (key, time)]
    seconds = slice_seconds(events, time)
    row = F.struct(*others) if others else F.struct(F.lit(True))
    events = events.select(F.col(key).alias("_key"), F.col(time).alias("_at"), time_slice(time, seconds).alias("_slice"), row.alias("_event"))
    # Of intervals that begin together, only the one that lasts is ever in force.
    begun = intervals.where(F.col("_key").isNotNull() & (F.col("_to").isNull() | (F.col("_from") < F.col("_to"))))
    used = events.select(F.col("_key").alias("_owner"), "_slice").distinct()
    reaches = F.col("_to").isNull() | (F.col("_slice") <= time_slice("_to", seconds))
    held = begun.join(used, (F.col("_key") == F.col("_owner")) & (F.col("_slice") >= time_slice("_from", seconds)) & reaches)
    held = held.select("_key", F.col("_from").alias("_at"), "_slice", F.struct("_to", *picks).alias("_version"))
    # Dealt by slice alone, so that the rows of a date stay in few tasks.
    stream = events.unionByName(held, allowMissingColumns=True).repartition("_slice")
    # Versions come before events of the same instant.
    so_far = Window.partitionBy("_slice", "_key").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = stream.withColumn("_last", F.last("_version", ignorenulls=True).over(so_far)).where("_event IS NOT NULL")
    holds = F.col("_at").isNotNull() & (F.col("_last._to").isNull() | (F.col("_at") < F.col("_last._to")))
    return found.select(
        F.col("_key").alias(key), F.col("_at").alias(time), *[F.col(f"_event.{c}").alias(c) for c in others],
        *[F.when(holds, F.col(f"_last.{c}")).alias(c) for c in picks],
    )


def _join_in_force(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time: str,
    strategy: str = "auto",
    days: Sequence[int] | None = None,
    overlapping: bool = True,
    by_date: bool = False,
    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
    hot_events: int = HOT_KEY_EVENTS,
    salts: int = SALTS,
) -> DataFrame:
    """Left join events to the intervals (_key, _from, _to and others) that hold their time."""
    first, last = day_number("_from"), day_number("_to")

    def covered(days: Column) -> Column:
        return F.filter(days, lambda day: (day >= first) & (last.isNull() | (day <= last)))

    if strategy in ("auto", "broadcast"):
        known = F.lit(list(event_days(events, time) if days is None else days)).cast("array<bigint>")
    if strategy == "auto":
        size = F.octet_length(F.to_json(F.struct(*intervals.columns))) * F.size(covered(known)).cast("long")
        small = (intervals.agg(F.sum(size)).first()[0] or 0) <= broadcast_max_bytes
        strategy = "broadcast" if small else "shuffle" if overlapping else "slice" if by_date else "carry"
    columns = [*events.columns, *[c for c in intervals.columns if c not in ("_key", "_from", "_to")]]
    if strategy == "slice":
        return _sliced(events, intervals, key, time).select(*columns)
    if strategy == "carry":
        return _carried(events.withColumn("_key", F.col(key)), intervals, time).select(*columns)
    events = events.withColumns({"_key": F.col(key), "_day": day_number(time)})
    on = ["_key", "_day"]
    if strategy == "broadcast":
        spans = F.broadcast(intervals.withColumn("_day", F.explode(covered(known))))
    elif strategy == "shuffle":
        events, spans = _salted(events, intervals, covered, hot_events, salts)
        on.append("_salt")
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    events, spans = events.alias("e"), spans.alias("s")
    at, end = F.col(f"e.{time}"), F.col("s._to")
    matches = (F.col("s._from") <= at) & (end.isNull() | (at < end))
    for name in on:
        matches &= F.col(f"e.{name}") == F.col(f"s.{name}")
    return events.join(spans, matches, "left").select(*columns)


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    key: str = "product_id",
    time: str = "event_time",
    start: str = "valid_from",
    end: str = "valid_to",
    columns: Sequence[str] = ("product_sk",),
    **plan,
) -> DataFrame:
    """Left join every event to each version in force at its time.

    ``columns`` are taken from the version table, renamed if given as
    ``"name AS alias"``, and must not repeat a name of the events. ``plan`` may
    set how Spark joins, never what: ``strategy`` is ``"broadcast"``,
    ``"shuffle"``, ``"carry"``, ``"slice"`` or ``"auto"`` (by ``broadcast_max_bytes``); ``days``
    gives the events' ``event_days`` where the caller can find them with less
    work; ``overlapping`` is False where versions of a key never overlap,
    and ``by_date`` True where the result is then to be written by date;
    ``hot_events`` and ``salts`` rule the splitting of hot keys.
    """
    picks = [[part.strip() for part in c.split(" AS ")] for c in columns]
    intervals = versions.select(
        F.col(key).alias("_key"), F.col(start).alias("_from"), F.col(end).alias("_to"),
        *[F.col(names[0]).alias(names[-1]) for names in picks],
    )
    return _join_in_force(events, intervals, key, time, **plan)


def coverage_segments(
    versions: DataFrame,
    key: str = "product_id",
    start: str = "valid_from",
    end: str = "valid_to",
) -> DataFrame:
    """Disjoint time segments per key with the number of versions in force (depth >= 1).

    A sweep over interval starts (+1) and ends (-1): the running sum after each
    boundary is the depth until the next boundary. Intervals that end at or
    before their start are never in force and left out.
    """
    versions = versions.where(F.col(end).isNull() | (F.col(end) > F.col(start)))
    bounds = versions.select(key, F.col(start).alias("t"), F.lit(1).alias("d")).unionByName(
        versions.where(F.col(end).isNotNull()).select(key, F.col(end).alias("t"), F.lit(-1).alias("d"))
    )
    per_t = bounds.groupBy(key, "t").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(key).orderBy("t")
    return (
        per_t.select(
            key, F.col("t").alias("seg_from"),
            F.lead("t").over(w).alias("seg_to"),
            F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("depth"),
        )
        .where(F.col("depth") >= 1)
    )


def join_coverage(
    events: DataFrame, versions: DataFrame, key: str = "product_id", time: str = "event_time", **plan
) -> DataFrame:
    """One row: events, events with no version, events with two or more, and the unmatched share.

    Each event falls in at most one coverage segment, so a single left join
    against the segments classifies every event without fanning rows out.
    ``plan`` is that of ``point_in_time_join``.
    """
    segments = coverage_segments(versions.distinct(), key)
    segments = segments.select(F.col(key).alias("_key"), F.col("seg_from").alias("_from"), F.col("seg_to").alias("_to"), "depth")
    joined = _join_in_force(events.select(key, time), segments, key, time, **{"overlapping": False, **plan})
    return joined.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("depth").isNull()).alias("unmatched_events"),
        F.count_if(F.col("depth") >= 2).alias("multi_matched_events"),
    ).withColumn(
        "unmatched_share",
        F.when(F.col("total_events") > 0, F.col("unmatched_events") / F.col("total_events")).otherwise(F.lit(0.0)),
    )
