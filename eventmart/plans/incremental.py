"""Incremental maintenance: later deliveries merged into existing tables.

Every merge here equals a full rebuild over all deliveries, because cleaning
is row-wise followed by whole-row deduplication and the type-2 history is a
function of the set of observations. Merges touch only what changes: silver
and fact partitions are rewritten per affected date with dynamic partition
overwrite, and the history is recomputed only for the products a delivery
touches. What a merge adds is first written to a fresh staging folder (which also
cuts the lineage), and Spark puts the files of changed dates in place once all
are written, so a failed merge never leaves a table half-written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import cleaning, history
from eventmart.operators.ordering import slice_seconds, time_slice
from eventmart.operators.quality import GateFailure, compare_columns, stage_report
from eventmart.sources.files import read_table, remove_written, write_table


def land(spark: SparkSession, lines: DataFrame, bronze_path: str, load_date: dt.date | str) -> None:
    """Append a delivery to bronze under its load date; reloading a date replaces only that date."""
    missing, _ = compare_columns(lines.columns)
    if missing:
        raise ValueError(f"delivery lacks columns {missing}")
    write_table(cleaning.stamp_ingestion(lines, load_date), bronze_path, ["ingestion_date"], replace="partitions", cluster="as_is")


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze with the union of all deliveries' columns (absent ones NULL)."""
    return spark.read.option("mergeSchema", "true").parquet(bronze_path)


def days_of(df: DataFrame, date: str) -> list:
    """The distinct values of a date column, sorted (a bounded, small list)."""
    return [r[0] for r in df.select(date).distinct().orderBy(date).collect()]


def on_days_of(table: DataFrame, rows: DataFrame, date: str = "event_date") -> DataFrame:
    """The rows of ``table`` on the dates that ``rows`` touch.

    The dates go into the filter as values, so that a table partitioned by date
    is read only there.
    """
    days = days_of(rows, date)
    return table.where(F.col(date).isin(days)) if days else table.limit(0)


def rows_left(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The distinct silver ``rows`` that ``gone`` lacks, NULL equal to NULL, dealt so that they can be written by date."""
    columns = rows.columns
    both = rows.withColumn("_gone", F.lit(False)).unionByName(gone.select(*columns).withColumn("_gone", F.lit(True)))
    dealt = both.withColumn("_slice", time_slice("event_time", slice_seconds(rows, "event_time"))).repartition("_slice")
    return dealt.groupBy(*columns, "_slice").agg(F.bool_or("_gone").alias("_gone")).where("NOT _gone").select(*columns)


def new_silver_rows(silver: DataFrame, lines: DataFrame) -> DataFrame:
    """Cleaned rows of ``lines`` that ``silver`` does not hold yet.

    Only the silver partitions of the dates the lines touch are compared.
    """
    cleaned = cleaning.clean_events(lines)
    existing = on_days_of(silver, cleaned)
    return cleaned.select(*silver.columns).subtract(existing.select(*silver.columns))


def write_checked(
    df: DataFrame, path: str, date: str, measures: Mapping[str, Column], required: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> tuple[dict[str, Any], list]:
    """Replace the dates of a table that ``df`` has, unless one of the ``required`` columns holds a NULL.

    A NULL there fails the write before Spark puts any file in place, so rows
    need no copy to be checked on, and ``df`` may read the table itself. The rows of a date must
    already be in few tasks. Returns the ``measures`` and the dates that were replaced.
    """
    absent = {c: F.coalesce(c, F.raise_error(F.lit(f"{c} is NULL"))) for c in required}
    try:
        seen = write_table(
            df.withColumns(absent) if absent else df, path, [date], "partitions", "as_is",
            {**measures, "_dates": F.collect_set(date)}, sort_by,
        )
        return seen, list(seen.pop("_dates", None) or [])
    except Exception:
        seen = df.agg(*[c.alias(n) for n, c in measures.items()], *[F.count_if(F.col(c).isNull()).alias(f"_absent_{c}") for c in required]).first().asDict()
        if not sum(seen.pop(f"_absent_{c}") for c in required):
            raise
        return seen, []


def with_all_rows(checks: list, table: DataFrame, staged: DataFrame, date: str = "event_date") -> list:
    """The checks of staged dates, their row count turned into that of the whole table once they are in place."""
    rest = table.where(~F.col(date).isin(days_of(staged, date))).count()
    return [(n, s, seen + rest, seen + rest >= 1) if n == "row_count" else (n, s, seen, passed) for n, s, seen, passed in checks]


def merge_silver(spark: SparkSession, silver_path: str, lines: DataFrame, staging_path: str, gates=None) -> DataFrame:
    """Upsert ``lines`` into the date-partitioned silver table at ``silver_path``.

    Returns the rows that were new. Only the dates that gain rows are rewritten;
    merging the same lines again changes nothing. ``gates`` maps the new rows of
    these dates to ``(check, subject, observed, passed)`` tuples, of which a row
    count is extended to the whole table; a failing one raises ``GateFailure``
    before the table is touched.
    """
    silver = read_table(spark, silver_path, if_empty=cleaning.clean_events(lines).schema)
    fresh = new_silver_rows(silver, lines)
    write_table(fresh, f"{staging_path}/new", ["event_date"])
    fresh = read_table(spark, f"{staging_path}/new", silver.schema).select(*silver.columns)
    merged = on_days_of(silver, fresh).unionByName(fresh)
    checks = with_all_rows(gates(merged), silver, merged) if gates else []
    if not all(c[3] for c in checks):
        raise GateFailure(silver_path, checks)
    # Both parts are read from files of one date each, so they can be checked first and then be written only once.
    write_table(merged, silver_path, ["event_date"], replace="partitions", cluster="as_is", sort_by=["user_session", "event_time"])
    return fresh


def affected_dates(old: DataFrame, new: DataFrame, date: str = "event_date") -> DataFrame:
    """Dates whose multiset of rows differs between ``old`` and ``new``."""
    cols = new.columns
    gone = old.select(*cols).exceptAll(new.select(*cols)).select(date)
    came = new.select(*cols).exceptAll(old.select(*cols)).select(date)
    return gone.unionByName(came).distinct()


def gated_replace(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    report_path: str,
    gates,
    partition_by: list[str] | None = None,
    enforce: bool = True,
) -> tuple[DataFrame, list]:
    """Write ``df`` to a staged copy, run ``gates`` on it, then let it replace the table at ``path``.

    ``gates`` maps the copy to ``(check, subject, observed, passed)``
    tuples; they are saved as JSON at ``report_path``. With ``enforce`` a failing
    gate raises ``GateFailure`` and the table stays as it was; without it the
    table is replaced and the verdict only reported.
    """
    staged = f"{path}-staged-{uuid.uuid4().hex[:12]}"
    write_table(df, staged, partition_by or [])
    rows = read_table(spark, staged, df.schema)
    checks = gates(rows)
    stage_report(spark, path.rsplit("/", 1)[-1], checks).coalesce(1).write.mode("overwrite").json(report_path)
    if enforce and not all(c[3] for c in checks):
        raise GateFailure(path, checks)
    write_table(rows, path, partition_by or [], cluster="as_is")
    remove_written(spark, staged)
    return read_table(spark, path, df.schema), checks


def backfill_silver(
    spark: SparkSession,
    raw: DataFrame,
    silver_path: str,
    staging_path: str,
    days: Iterable[dt.date] | None = None,
) -> DataFrame:
    """Rebuild silver one event day at a time, each day's partition written on its own.

    Lines are typed and filtered once into a staging table partitioned by event
    date; each day then reads only its partition, deduplicates and replaces
    that day in silver. Days may run in any order or twice.
    """
    cols = [c for c in raw.columns if c not in ("ingestion_date", "arrived_at")]
    typed = raw.select(*cols).transform(cleaning.typed_events).transform(cleaning.derive_date)
    write_table(typed, f"{staging_path}/typed", ["event_date"])
    staged = read_table(spark, f"{staging_path}/typed")
    wanted = list(days) if days is not None else days_of(staged, "event_date")
    for day in wanted:
        rows = staged.where(F.col("event_date") == F.lit(str(day)).cast("date")).distinct()
        write_table(rows, silver_path, ["event_date"], replace="partitions")
    return read_table(spark, silver_path)


PRODUCT_BUCKETS = 16


def product_bucket(col: str = "product_id", buckets: int = PRODUCT_BUCKETS):
    """Hash bucket of a product id; tables partitioned by it are rewritten per bucket."""
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int").alias("product_bucket")


class HistoryStore:
    """A product history maintained from batches of event lines.

    Two tables, both partitioned by product bucket: an append-only log of
    observations (product, instant, attributes) and the history derived from
    it. The history depends only on the greatest attributes per product and
    instant, a maximum, so repeated or replayed observations never change it.
    A batch appends its observations and then rewrites the history of the
    buckets it touches from their observations, without rereading silver.
    A failure anywhere is repaired by running the batch again.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = PRODUCT_BUCKETS):
        self.spark = spark
        self.obs_path = f"{root}/observations"
        self.history_path = f"{root}/history"
        self.buckets = buckets
        #: Whether the log is small enough for the observations of a product to be dealt to one task.
        self.reduced = False

    def _observations(self, events: DataFrame) -> DataFrame:
        return history.observations(events).withColumn("product_bucket", product_bucket(buckets=self.buckets))

    def _versions(self, obs: DataFrame) -> DataFrame:
        obs = obs.drop("product_bucket")
        # Dealt by product once, they need no other shuffle.
        reduced = history.observations(obs.repartition("product_id") if self.reduced else obs)
        return history.versions_from_observations(reduced).withColumn(
            "product_bucket", product_bucket(buckets=self.buckets)
        )

    def create(self, silver: DataFrame, coming: DataFrame | None = None) -> None:
        """Start from the silver rows of a first delivery.

        Where all lines to be applied are known (``coming``), the log keeps only
        observations that can still matter beside them, so that a batch costs
        what changes, not what the table holds.
        """
        obs, self.reduced = history.observations(silver), coming is not None
        if coming is not None:
            obs = history.observations_beside(obs, cleaning.typed_events(coming))
        write_table(obs.withColumn("product_bucket", product_bucket(buckets=self.buckets)), self.obs_path, ["product_bucket"])
        write_table(self._versions(read_table(self.spark, self.obs_path)), self.history_path, ["product_bucket"])

    def apply(self, lines: DataFrame) -> None:
        """Fold one batch of raw lines into the observations and the history."""
        new = self._observations(cleaning.typed_events(lines))
        counts = {str(b): F.count_if(F.col("product_bucket") == b) for b in range(self.buckets)}
        seen = write_table(new, self.obs_path, ["product_bucket"], replace="nothing", measures=counts)
        touched = [int(b) for b, rows in seen.items() if rows]
        if not touched:
            return
        obs = read_table(self.spark, self.obs_path).where(F.col("product_bucket").isin(touched))
        write_table(self._versions(obs), self.history_path, ["product_bucket"], replace="partitions")

    def history(self) -> DataFrame:
        cols = ["product_sk", "product_id", "category_id", "brand", "price", "valid_from", "valid_to", "is_current"]
        return read_table(self.spark, self.history_path).select(*cols)
