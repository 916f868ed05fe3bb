"""Streams stopped part-way and restarted on the same checkpoint end where a batch job does."""

import pytest
from pyspark.sql import functions as F

from eventmart.operators import cleaning, dimensions, history
from eventmart.operators.temporal import point_in_time_join
from eventmart.plans import incremental, tables
from eventmart.session import new_run_folder
from eventmart.sources.files import read_table, write_table
from eventmart.streaming import streams
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def landing(spark, sf01):
    """The late lines split into four files by arrival, delivered in two steps."""
    late = tables.table(spark, sf01, "late_events")
    root = new_run_folder(spark, "stream-test")
    part = F.pmod(F.dayofyear("arrived_at"), F.lit(4))
    parts = [late.where(part == i) for i in range(4)]
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(f"{root}/staged/{i}")
    return root, late.schema, parts


def deliver(spark, landing_root, upto):
    """Copy the staged files not yet delivered, up to ``upto``, into a landing folder."""
    for i in range(upto + 1):
        target = f"{landing_root}/landing/{i}"
        try:
            spark.read.parquet(target).schema
            continue
        except Exception:
            pass
        read_table(spark, f"{landing_root.rsplit('/', 1)[0]}/staged/{i}").coalesce(1).write.parquet(target)


def source(spark, landing_root, schema):
    return streams.line_stream(spark, f"{landing_root}/landing/*", schema, files_per_batch=1)


def test_bronze_stream_restart_exactly_once(spark, landing):
    root, schema, parts = landing
    src = f"{root}/bronze"
    out = new_run_folder(spark, "bronze-stream")
    ck = out + "/_checkpoint"
    deliver(spark, src, 1)
    streams.land_bronze(source(spark, src, schema), f"{out}/bronze", ck).awaitTermination()
    deliver(spark, src, 3)
    streams.land_bronze(source(spark, src, schema), f"{out}/bronze", ck).awaitTermination()
    got = read_table(spark, f"{out}/bronze").drop("ingestion_date")
    want = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_silver_dedup_stream_equals_batch(spark, landing, sf01):
    root, schema, _ = landing
    src = f"{root}/silver"
    out = new_run_folder(spark, "silver-stream")
    deliver(spark, src, 0)
    streams.dedup_into_silver(source(spark, src, schema), f"{out}/silver", f"{out}/q", f"{out}/_ck").awaitTermination()
    deliver(spark, src, 3)
    streams.dedup_into_silver(source(spark, src, schema), f"{out}/silver", f"{out}/q", f"{out}/_ck").awaitTermination()
    got = read_table(spark, f"{out}/silver")
    want = cleaning.clean_events(tables.table(spark, sf01, "late_events")).select(*got.columns)
    assert rows_of(got.collect()) == rows_of(want.collect())
    rejected = read_table(spark, f"{out}/q").count()
    assert rejected == cleaning.rejected_rows(tables.table(spark, sf01, "late_events")).count()


def test_silver_upsert_stream_stopped_and_restarted(spark, landing, sf01):
    root, schema, _ = landing
    out, src = new_run_folder(spark, "upsert-stream"), f"{root}/upsert"
    write_table(tables.silver(spark, sf01), f"{out}/silver", ["event_date"])
    for upto in (1, 3):
        deliver(spark, src, upto)
        streams.upsert_into_silver(source(spark, src, schema), f"{out}/silver", f"{out}/s", f"{out}/_ck").awaitTermination()
    got = read_table(spark, f"{out}/silver")
    both = tables.table(spark, sf01, "raw_events").unionByName(tables.table(spark, sf01, "late_events").drop("arrived_at"))
    assert rows_of(got.collect()) == rows_of(cleaning.clean_events(both).select(*got.columns).collect())


def test_first_seen_stream_stopped_and_restarted(spark, landing, sf01):
    root, schema, _ = landing
    out, src = new_run_folder(spark, "users-stream"), f"{root}/users"
    for upto in (1, 3):
        deliver(spark, src, upto)
        streams.first_seen_upsert(source(spark, src, schema), f"{out}/users", f"{out}/s", f"{out}/_ck").awaitTermination()
    want = dimensions.first_seen(cleaning.clean_events(tables.table(spark, sf01, "late_events")))
    assert rows_of(read_table(spark, f"{out}/users").select(*want.columns).collect()) == rows_of(want.collect())


def test_enrichment_stream_stopped_and_restarted(spark, landing, sf01):
    root, schema, _ = landing
    out, src = new_run_folder(spark, "enrich-stream"), f"{root}/enrich"
    versions = tables.table(spark, sf01, "product_history").distinct()
    for upto in (1, 3):
        deliver(spark, src, upto)
        streams.enrich_with_versions(source(spark, src, schema), versions, f"{out}/e", f"{out}/_ck").awaitTermination()
    events = cleaning.clean_events(tables.table(spark, sf01, "late_events"))
    want = point_in_time_join(events, versions, columns=("product_sk", "price AS version_price", "valid_from"))
    assert rows_of(read_table(spark, f"{out}/e").select(*want.columns).collect()) == rows_of(want.collect())


def test_product_history_stream_equals_full_rebuild(spark, landing, sf01):
    root, schema, _ = landing
    out = new_run_folder(spark, "history-stream")
    store = incremental.HistoryStore(spark, f"{out}/store")
    store.create(tables.silver(spark, sf01))
    src = f"{root}/history"
    deliver(spark, src, 1)
    streams.maintain_history(source(spark, src, schema), store, f"{out}/_ck").awaitTermination()
    deliver(spark, src, 3)
    streams.maintain_history(source(spark, src, schema), store, f"{out}/_ck").awaitTermination()
    got = store.history()
    both = tables.table(spark, sf01, "raw_events").unionByName(tables.table(spark, sf01, "late_events").drop("arrived_at"))
    want = history.scd2(cleaning.clean_events(both)).select(*got.columns)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_rejects_by_arrival_replay_safe(spark, landing, sf01):
    root, schema, _ = landing
    out = new_run_folder(spark, "rejects-stream")
    src = f"{root}/rejects"
    deliver(spark, src, 3)
    streams.rejects_by_arrival(source(spark, src, schema), f"{out}/p", f"{out}/_ck").awaitTermination()
    got = {r.arrival_date: (r.lines, r.rejected) for r in streams.arrival_totals(read_table(spark, f"{out}/p")).collect()}
    late = tables.table(spark, sf01, "late_events")
    total = late.count()
    assert sum(v[0] for v in got.values()) == total
    assert sum(v[1] for v in got.values()) == cleaning.rejected_rows(late).count()


@pytest.mark.parametrize(
    "job,sql",
    [
        ("stream_bronze_ingest", "STREAM_BRONZE_INGEST_SQL"),
        ("stream_first_seen_users", "STREAM_FIRST_SEEN_USERS_SQL"),
        ("stream_fact_enrichment", "STREAM_FACT_ENRICHMENT_SQL"),
        ("stream_rejects_by_arrival", "STREAM_REJECTS_BY_ARRIVAL_SQL"),
    ],
)
def test_stream_jobs_match_sql(spark, sf01, duck, job, sql):
    from eventmart.streaming import jobs

    from tests.conftest import assert_same

    assert_same(getattr(jobs, job)(spark, sf01), duck, getattr(jobs, sql))
