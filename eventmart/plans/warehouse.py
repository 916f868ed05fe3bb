"""The gated warehouse build: raw lines to bronze, silver, three dimensions and facts.

Layout under one root folder::

    bronze/             raw text lines, partitioned by ingestion_date
    silver/             cleaned events, partitioned by event_date
    dim_users/ dim_categories/ dim_products_scd2/
    fact_events/        partitioned by event_date
    _staging/           copies that are written and checked before they replace a table
    _stale_days/        dates whose facts must be built again
    _quality/<stage>/   the stage's latest check report (JSON)
    _profiles/<stage>/  column profiles (JSON, informational)
    _started/ _audit/   append-only run records (Parquet)

Every stage after bronze writes a staged copy, which counts rows and NULLs as it
is written, runs its gates, saves its report, and only then replaces its table,
whole or by the dates that changed. A failed gate leaves the table as it was,
unless the warehouse is told that this gate only warns. Bronze checks column
names and the row count on the input before landing it; a load replaces only its
own date. Stages read their inputs from the tables, so any stage can run on its
own, and one that is killed while it replaces its table is done again on resuming.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.keys import UUID_TEXT, digest_key, pack_hex, unpack_hex, utc_text
from eventmart.operators import cleaning, dimensions, history, quality, temporal
from eventmart.session import use_utc
from eventmart.sources.files import move_written, path_exists, read_table, remove_written, write_table

STAGES = ("bronze", "silver", "dim_users", "dim_categories", "dim_products_scd2", "fact_events")
PARTITIONS = {"bronze": ["ingestion_date"], "silver": ["event_date"], "fact_events": ["event_date"]}
# Events of a session lie together, since their session and user then take little space.
SORTED = {"bronze": ["user_session", "event_time"], "silver": ["user_session", "event_time"], "fact_events": ["user_session", "event_time"]}
# Columns of partitioned tables, which hold no file that tells them while they are empty.
COLUMNS = {
    "bronze": "event_time string, event_type string, product_id string, category_id string, category_code string, "
    "brand string, price string, user_id string, user_session string, ingestion_date date",
    "silver": "event_time timestamp, event_type string, product_id bigint, category_id bigint, category_code string, "
    "brand string, price double, user_id bigint, user_session string, event_date date",
    "fact_events": "event_id string, user_id bigint, product_sk bigint, event_time timestamp, event_type string, "
    "price_at_event double, user_session string, event_date date",
}
# Tables that a stage builds from.
INPUTS = {
    "bronze": (), "silver": ("bronze",), "dim_users": ("silver",), "dim_categories": ("silver",),
    "dim_products_scd2": ("silver",), "fact_events": ("silver", "dim_products_scd2"),
}
DIMENSION_KEYS = {"dim_users": "user_id", "dim_categories": "category_id", "dim_products_scd2": "product_sk"}
# Every gate that can hold a table back, as ``warn_only`` names them.
EVERY_GATE = tuple(f"{s}.{c}" for s in STAGES for c in ("schema", "row_count", "not_null", "primary_key"))

RESULT_SCHEMA = "table_name string, row_count bigint, gate_passed boolean"
STALE_SCHEMA = "event_date date, since timestamp"
STARTED_SCHEMA = "job_name string, start_time timestamp, load_date date"
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("load_date", T.DateType()),
    ]
)


Check = tuple[str, str, int, bool]


@dataclass(frozen=True)
class Layout:
    """Folder layout of one warehouse."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def report(self, stage: str) -> str:
        return f"{self.root}/_quality/{stage}"

    def profile(self, stage: str) -> str:
        return f"{self.root}/_profiles/{stage}"

    @property
    def stale_days(self) -> str:
        return f"{self.root}/_stale_days"

    @property
    def audit(self) -> str:
        return f"{self.root}/_audit"

    @property
    def started(self) -> str:
        return f"{self.root}/_started"


@dataclass
class StageOutcome:
    """What a stage's gates said.

    ``passed`` tells whether every gate held, ``stopped`` whether the table stays
    as it was: because a gate failed, or because a table it is built from did.
    """

    name: str
    rows: int
    passed: bool
    stopped: bool
    checks: Sequence[Check]


def fact_rows(silver: DataFrame, versions: DataFrame, strategy: str = "auto") -> DataFrame:
    """Fact rows: every silver event with its content id and the version in force at its time."""
    session = pack_hex("user_session", UUID_TEXT).alias("user_session")
    events = silver.select("user_id", "product_id", "event_time", "event_type", "price", session, "event_date")
    joined = temporal.point_in_time_join(events, versions, columns=("product_sk",), strategy=strategy, overlapping=False, by_date=True)
    # The id is long and does not compress, so it is made after rows were moved.
    return joined.select(
        digest_key("user_id", "product_id", utc_text("event_time")).alias("event_id"), "user_id", "product_sk", "event_time", "event_type",
        F.col("price").alias("price_at_event"), unpack_hex("user_session", UUID_TEXT).alias("user_session"), "event_date",
    )


FACT_GATES = {"not_null": ("event_id", "user_id", "event_time"), "unmatched": "product_sk"}


def check_measures(not_null: Sequence[str] = (), key: str | None = None, unmatched: str | None = None) -> dict[str, Column]:
    """The aggregates that a stage's gates need: row count, NULL counts, key check, coverage.

    All but those of a key can be taken while the table is written.
    """
    measures = {"_rows": F.count(F.lit(1))} | {f"_null_{c}": F.count_if(F.col(c).isNull()) for c in not_null}
    if key:
        measures |= {"_distinct": F.count_distinct(F.struct(key)), "_null_key": F.count_if(F.col(key).isNull())}
    if unmatched:
        measures["_unmatched"] = F.count_if(F.col(unmatched).isNull())
    return measures


def checks_from(
    measured: Mapping[str, Any], not_null: Sequence[str] = (), key: str | None = None, unmatched: str | None = None
) -> list[Check]:
    """A stage's gates from its ``check_measures``."""
    rows = int(measured.get("_rows", 0))
    checks: list[Check] = [("row_count", "*", rows, rows >= 1)]
    checks += [("not_null", c, int(measured.get(f"_null_{c}", 0)), not measured.get(f"_null_{c}")) for c in not_null]
    if key:
        observed = rows - int(measured["_distinct"]) + int(measured["_null_key"])
        checks.append(("primary_key", key, observed, observed == 0))
    if unmatched:
        # Facts without a version are reported, never a failure.
        checks.append(("coverage", unmatched, int(measured.get("_unmatched", 0)), True))
    return checks


def table_checks(df: DataFrame, **gates) -> list[Check]:
    """A stage's gates from one aggregation over a table; ``gates`` are those of ``check_measures``."""
    return checks_from(df.agg(*[c.alias(n) for n, c in check_measures(**gates).items()]).first().asDict(), **gates)


class Warehouse:
    """One warehouse root and the stages that build it.

    ``warn_only`` names gates as ``"<stage>.<check>"``, such as
    ``"dim_categories.primary_key"``. When one of them fails, the report and the
    run record say so, and the table is replaced all the same.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        load_date: dt.date | str,
        run_id: str | None = None,
        warn_only: Collection[str] = (),
    ):
        self.spark = use_utc(spark)
        self.layout = Layout(root.rstrip("/"))
        self.load_date = str(load_date)
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.warn_only = frozenset(warn_only)
        #: Rows of tables that this run built but whose gates kept them from being put in place.
        self.held_back: dict[str, DataFrame] = {}

    # -- bookkeeping -------------------------------------------------------
    def save_report(self, stage: str, checks: Sequence[Check]) -> DataFrame:
        report = quality.stage_report(self.spark, stage, checks)
        report.coalesce(1).write.mode("overwrite").json(self.layout.report(stage))
        return report

    def save_profile(self, stage: str, profile: DataFrame) -> list:
        """Save a column profile and return its rows."""
        rows = profile.collect()
        self.spark.createDataFrame(rows, profile.schema).coalesce(1).write.mode("overwrite").json(self.layout.profile(stage))
        return rows

    def record(self, stage: str, start: dt.datetime, status: str, rows: int, error: str | None) -> None:
        end = dt.datetime.now(dt.timezone.utc)
        row = (
            stage, start, end, (end - start).total_seconds(), status, int(rows), error, self.run_id,
            dt.date.fromisoformat(self.load_date),
        )
        self.spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.layout.audit)

    def mark_start(self, stage: str, start: dt.datetime) -> None:
        """Note that a stage begins to write, so that a killed one is known by its missing record."""
        row = (stage, start, dt.date.fromisoformat(self.load_date))
        self.spark.createDataFrame([row], STARTED_SCHEMA).coalesce(1).write.mode("append").parquet(self.layout.started)

    def latest_starts(self) -> dict[str, dt.datetime]:
        """When each stage last began: bronze for this load date, the others, which replace whole tables, for any."""
        if not path_exists(self.spark, self.layout.started):
            return {}
        own = (F.col("job_name") != "bronze") | (F.col("load_date") == F.lit(self.load_date).cast("date"))
        rows = read_table(self.spark, self.layout.started).where(own).groupBy("job_name").agg(F.max("start_time").alias("t"))
        return {r.job_name: r.t for r in rows.collect()}

    def mark_stale(self, days: Collection[dt.date]) -> None:
        """Note dates whose facts no longer fit silver or the product history, before those change."""
        now = dt.datetime.now(dt.timezone.utc)
        if days:
            rows = self.spark.createDataFrame([(day, now) for day in days], STALE_SCHEMA)
            rows.coalesce(1).write.mode("append").parquet(self.layout.stale_days)

    def stale_days(self) -> list[dt.date]:
        """The dates noted since facts were last brought up to date, by whichever run."""
        if not path_exists(self.spark, self.layout.stale_days):
            return []
        built = self.audit().where("job_name = 'fact_events' AND status = 'success'").agg(F.max("start_time").alias("built"))
        days = read_table(self.spark, self.layout.stale_days).join(built, F.col("built").isNull() | (F.col("since") > F.col("built")))
        return [r[0] for r in days.select("event_date").distinct().collect()]

    def audit(self) -> DataFrame | None:
        if not path_exists(self.spark, self.layout.audit):
            return None
        return read_table(self.spark, self.layout.audit)

    def read(self, name: str) -> DataFrame:
        """The table in use; bronze has the columns of all its deliveries."""
        return read_table(self.spark, self.layout.table(name), if_empty=COLUMNS.get(name), merge_schema=name == "bronze")

    def input(self, name: str) -> DataFrame:
        """What later stages build from: the table, or what this run built for it if a gate held that back."""
        return self.held_back[name] if name in self.held_back else self.read(name)

    # -- replacing tables ----------------------------------------------------
    def judge(self, name: str, checks: Sequence[Check]) -> StageOutcome:
        """Save a stage's report and tell whether its table may be replaced."""
        self.save_report(name, checks)
        failed = [f"{name}.{c[0]}" for c in checks if not c[3]]
        rows = next(c[2] for c in checks if c[0] == "row_count")
        stopped = not self.warn_only.issuperset(failed) or any(i in self.held_back for i in INPUTS[name])
        return StageOutcome(name, rows, not failed, stopped, checks)

    def stage(self, name: str, df: DataFrame, measures: Mapping[str, Column] | None = None) -> tuple[str, DataFrame, dict[str, Any]]:
        """Write rows for a table beside it; returns the copy's folder, the copy, and the measures taken while writing.

        The rows of a date must already be in few tasks.
        """
        path = f"{self.layout.root}/_staging/{uuid.uuid4().hex[:12]}/{name}"
        seen = write_table(df, path, PARTITIONS.get(name, []), cluster="as_is", measures=measures, sort_by=SORTED.get(name, []))
        return path, read_table(self.spark, path, df.schema), seen

    def put_in_place(self, name: str, staged: str, rows: DataFrame, values: Collection | None = None) -> None:
        """Let a staged copy replace the table, or only these values of its partition column, and delete the copy.

        Where there is no table yet, the copy becomes it.
        Spark's partition overwrite leaves alone what the copy has no rows for,
        so a value that has none any more gets an empty file.
        """
        columns, path = PARTITIONS.get(name, []), self.layout.table(name)
        if values is None:
            if move_written(self.spark, staged, path):
                return
            write_table(rows, path, columns, cluster="as_is")
        elif values:
            write_table(rows, path, columns, "partitions", "as_is")
            filled = {r[0] for r in rows.select(*columns).distinct().collect()}
            for value in set(values) - filled:
                write_table(rows.drop(*columns).limit(0), f"{path}/{columns[0]}={value}")
        remove_written(self.spark, staged)

    def replace(self, name: str, df: DataFrame, before: Callable[[DataFrame], None] = lambda rows: None, **gates) -> StageOutcome:
        """Build a table from ``df``: stage it, judge it by ``gates``, and put it in place unless one stops it.

        ``before`` is called with the staged rows right before they are put in place.
        """
        counted = check_measures(**gates)
        staged, rows, seen = self.stage(name, df, None if gates.get("key") else counted)
        checks = table_checks(rows, **gates) if gates.get("key") else checks_from(seen, **gates)
        return self._settle(name, staged, rows, checks, before)

    def _settle(self, name: str, staged: str, rows: DataFrame, checks: Sequence[Check], before: Callable[[DataFrame], None]) -> StageOutcome:
        out = self.judge(name, checks)
        self.held_back.pop(name, None)
        if out.stopped:
            self.held_back[name] = rows
        else:
            before(rows)
            self.put_in_place(name, staged, rows)
        return out

    # -- stages ------------------------------------------------------------
    def bronze(self, raw: DataFrame) -> StageOutcome:
        """Check names and rows of the delivery, then land it under the load date."""
        missing, _ = quality.compare_columns(raw.columns)
        profile = self.save_profile("bronze", quality.profile(raw))
        n = int(profile[0].row_count) if profile else 0
        out = self.judge("bronze", [("schema", "*", len(missing), not missing), ("row_count", "*", n, n >= 1)])
        landed = cleaning.stamp_ingestion(raw, self.load_date)
        self.held_back.pop("bronze", None)
        if out.stopped:
            self.held_back["bronze"] = landed.withColumns({c: F.lit(None).cast("string") for c in missing})
        else:
            write_table(landed, self.layout.table("bronze"), ["ingestion_date"], "partitions", "as_is", sort_by=[c for c in SORTED["bronze"] if c in landed.columns])
        return out

    def silver(self) -> StageOutcome:
        df = cleaning.clean_events_by_date(self.input("bronze"))
        required = {"not_null": cleaning.REQUIRED}
        staged, rows, seen = self.stage("silver", df, check_measures(**required) | quality.profile_measures(df.schema))
        measured = self.spark.createDataFrame([tuple(seen.values())], ", ".join(f"`{name}` bigint" for name in seen))
        self.save_profile("silver", quality.profile_rows(measured, df.schema))
        return self._settle("silver", staged, rows, checks_from(seen, **required), lambda rows: None)

    def dimension(self, name: str, df: DataFrame, before: Callable[[DataFrame], None] = lambda rows: None) -> StageOutcome:
        """Replace a dimension by ``df``, gated on its rows and its key."""
        return self.replace(name, df, before, key=DIMENSION_KEYS[name])

    def dim_users(self) -> StageOutcome:
        return self.dimension("dim_users", dimensions.first_seen(self.input("silver")))

    def dim_categories(self) -> StageOutcome:
        return self.dimension("dim_categories", dimensions.category_dimension(self.input("silver")))

    def dim_products_scd2(self) -> StageOutcome:
        return self.dimension("dim_products_scd2", history.scd2(self.input("silver")))

    def fact_events(self) -> StageOutcome:
        return self.replace("fact_events", fact_rows(self.input("silver"), self.input("dim_products_scd2")), **FACT_GATES)

    # -- runs ----------------------------------------------------------------
    def recorded(self, name: str, work: Callable[[], StageOutcome]) -> StageOutcome:
        """Do a stage's work with its run record; a gate that stops it is recorded, then raised."""
        start = dt.datetime.now(dt.timezone.utc)
        self.mark_start(name, start)
        try:
            out = work()
        except Exception as exc:
            self.record(name, start, "failed", 0, f"{type(exc).__name__}: {exc}")
            raise
        if out.stopped:
            failure = quality.GateFailure(name, out.checks)
            self.record(name, start, "failed", 0, str(failure))
            raise failure
        self.record(name, start, "success", out.rows, None if out.passed else f"quality gate warned for {name}")
        return out

    def run_stage(self, name: str, raw: DataFrame | None = None) -> StageOutcome:
        """Build one table from those before it."""
        return self.recorded(name, lambda: self.bronze(raw) if name == "bronze" else getattr(self, name)())

    def build(
        self,
        raw: DataFrame | None,
        stages: Sequence[str] = STAGES,
        stop_on_failure: bool = True,
        skip: Sequence[str] = (),
        recorded: dict[str, int] | None = None,
    ) -> DataFrame:
        """Run ``stages`` in order; returns one row per stage that ran.

        With ``stop_on_failure`` the run ends at the first failed gate (its row
        shows ``gate_passed`` false); otherwise every stage is evaluated on what
        the ones before it built, but neither a failing stage nor one built from
        it replaces its table. ``skip`` names stages already
        complete, reported with their ``recorded`` row counts.
        """
        rows: list[tuple[str, int, bool]] = []
        for name in stages:
            if name in skip:
                rows.append((name, int((recorded or {}).get(name, 0)), True))
                continue
            try:
                out = self.run_stage(name, raw)
                rows.append((name, out.rows, out.passed))
            except quality.GateFailure as failure:
                count = next(c[2] for c in failure.checks if c[0] == "row_count")
                rows.append((name, count, all(c[3] for c in failure.checks)))
                if stop_on_failure:
                    break
        return self.spark.createDataFrame(rows, RESULT_SCHEMA)

    def reports(self, stages: Sequence[str] = STAGES) -> DataFrame:
        """The saved check reports of ``stages``, one row per check."""
        out = None
        for s in stages:
            path = self.layout.report(s)
            try:
                rep = self.spark.read.schema(quality.REPORT_SCHEMA).json(path)
                rep.schema
            except Exception:
                continue
            out = rep if out is None else out.unionByName(rep)
        return out if out is not None else self.spark.createDataFrame([], quality.REPORT_SCHEMA)


def build_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    load_date: dt.date | str,
    stages: Sequence[str] = STAGES,
    stop_on_failure: bool = True,
) -> DataFrame:
    """Build the warehouse under ``root`` from raw event lines; one result row per stage that ran."""
    return Warehouse(spark, root, load_date).build(raw, stages, stop_on_failure)


def completed_stages(wh: Warehouse) -> dict[str, int]:
    """Stages whose last record for the load date is a success newer than its upstream's.

    Stages run in a fixed order, so a stage is complete only when it succeeded
    after every stage before it last succeeded; the first incomplete stage and
    all later ones must run again. A stage that began again after its last
    record was killed before its table was whole, so it is incomplete.
    """
    audit = wh.audit()
    if audit is None:
        return {}
    last = (
        audit.where(F.col("load_date") == F.lit(wh.load_date).cast("date"))
        .groupBy("job_name")
        .agg(F.max_by(F.struct("status", "rows_processed", "start_time", "end_time"), F.col("end_time")).alias("r"))
        .collect()
    )
    latest = {r.job_name: r.r for r in last}
    starts = wh.latest_starts()
    done: dict[str, int] = {}
    prev_end = None
    for name in STAGES:
        r = latest.get(name)
        if r is None or r.status != "success" or (prev_end is not None and r.end_time < prev_end):
            break
        if name in starts and starts[name] > r.start_time:
            break
        done[name] = int(r.rows_processed)
        prev_end = r.end_time
    return done


def resume_warehouse(
    spark: SparkSession,
    raw_path: str,
    root: str,
    load_date: dt.date | str,
) -> DataFrame:
    """Finish an interrupted build so it ends with the tables an uninterrupted run produces.

    Completed stages are not redone. Ingestion is skipped when the raw input is
    gone but bronze holds the load date. A stage that was killed is redone.
    """
    wh = Warehouse(spark, root, load_date)
    done = completed_stages(wh)
    raw = read_table(spark, raw_path) if path_exists(spark, raw_path) else None
    if raw is None and "bronze" not in done:
        bronze = wh.read("bronze").where(F.col("ingestion_date") == F.lit(wh.load_date).cast("date"))
        n = bronze.count()
        if n == 0:
            raise FileNotFoundError(f"no raw input at {raw_path} and no bronze rows for {load_date}")
        done = {"bronze": n}
    return wh.build(raw, STAGES, True, skip=list(done), recorded=done)
