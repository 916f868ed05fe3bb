import datetime as dt

from eventmart.operators import cleaning
from eventmart.session import new_run_folder
from eventmart.sources.files import read_csv_text, write_table

RAW = "event_time string, event_type string, product_id string, category_id string, category_code string, brand string, price string, user_id string, user_session string"


def test_defaults_then_trim_and_case_dedup(spark):
    rows = [
        ("2024-01-05 10:00:00 UTC", " VIEW ", "1", "7", None, None, "1.00", "9", "S1"),
        ("2024-01-05T10:00:00Z", "view", "1", "7", "UNKNOWN", "Unknown", "1.0", "9", "s1"),
        ("2024-01-05 10:00:00 UTC", "view", "1", "7", "a.b", " ", "1.00", "9", "S1"),
        ("2024-01-05 10:00:00 UTC", "view", "1", "7", "a.b", " Acme ", "1.00", "9", "S1"),
        ("not a time", "view", "1", "7", "a.b", "x", "1", "9", "S1"),
        ("2024-01-05 10:00:00 UTC", "view", "n/a", "7", "a.b", "x", "1", "9", "S1"),
        ("2024-01-05 10:00:00 UTC", "view", "1", "7", "a.b", "x", "1", "guest", "S1"),
    ]
    silver = cleaning.clean_events(spark.createDataFrame(rows, RAW))
    got = sorted((r.brand, r.category_code, r.event_type, r.user_session) for r in silver.collect())
    assert got == [("", "a.b", "view", "s1"), ("acme", "a.b", "view", "s1"), ("unknown", "unknown", "view", "s1")]
    assert {r.event_date for r in silver.collect()} == {dt.date(2024, 1, 5)}


def test_reasons_and_partition_of_lines(spark):
    rows = [
        ("not a time", "view", "1", "7", None, None, "1", "guest", "s"),
        (None, "view", "n/a", "7", None, None, "1", "5", "s"),
        ("2024-01-05 10:00:00 UTC", "view", "1", "7", None, None, "free", "5", "s"),
    ]
    df = spark.createDataFrame(rows, RAW)
    got = sorted(r.reason for r in cleaning.rejected_rows(df).collect())
    assert got == ["event_time,product_id", "event_time,user_id"]
    assert cleaning.clean_events(df).count() == 1


def test_one_line_loaded_twice_is_one_row(spark):
    rows = [("2024-01-05 10:00:00 UTC", "view", "1", "7", "a", "b", "1", "5", "s", dt.date(2024, 4, d)) for d in (1, 2)]
    df = spark.createDataFrame(rows, RAW + ", ingestion_date date")
    assert cleaning.clean_events(df).count() == 1


def test_csv_null_tokens_round_trip(spark):
    folder = new_run_folder(spark, "csv-test")
    # Made-up export lines for the test, with null tokens, quotes, commas and padding.
    text = (
        "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
        '2024-01-05 10:00:00 UTC, view ,n/a,NA,"a,b",,NULL,guest,"say ""hi"""\n'
        "not a time,view,1,2,null,N/A,nan,NaN,#N/A\n"
    )
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/csv")
    got = sorted(read_csv_text(spark, f"{folder}/csv").collect(), key=lambda r: r.event_time)
    assert tuple(got[0]) == ("2024-01-05 10:00:00 UTC", " view ", None, None, "a,b", None, None, "guest", 'say "hi"')
    assert tuple(got[1]) == ("not a time", "view", "1", "2", None, None, None, None, None)


def test_bronze_reload_replaces_only_its_date(spark):
    from eventmart.plans import incremental

    folder = new_run_folder(spark, "bronze-test")
    lines = spark.createDataFrame([("t", "view", "1", "2", "c", "b", "1", "3", "s")], RAW)
    incremental.land(spark, lines, f"{folder}/bronze", "2024-04-01")
    incremental.land(spark, lines.union(lines), f"{folder}/bronze", "2024-04-15")
    incremental.land(spark, lines.union(lines), f"{folder}/bronze", "2024-04-15")
    counts = {r[0]: r[1] for r in incremental.read_bronze(spark, f"{folder}/bronze").groupBy("ingestion_date").count().collect()}
    assert counts == {dt.date(2024, 4, 1): 1, dt.date(2024, 4, 15): 2}


def test_write_table_partitions(spark):
    folder = new_run_folder(spark, "write-test")
    df = spark.createDataFrame([(1, dt.date(2024, 1, d)) for d in (1, 2, 2)], "v long, event_date date")
    write_table(df, folder + "/t", ["event_date"])
    assert spark.read.parquet(folder + "/t").where("event_date = '2024-01-02'").count() == 2
