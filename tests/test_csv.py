"""Large CSV files read by many tasks give the same rows as one task does."""

import csv
import random

import pytest

from eventmart.session import new_run_folder
from eventmart.sources.files import csv_records, read_csv_text
from tests.conftest import rows_of


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_line_feeds_across_blocks(spark, tmp_path, ending):
    """Fields with line feeds, quotes and separators, some longer than a block, in two files."""
    random.seed(1)
    pieces = ["a", "b,c", 'say "hi"', "line\nfeed", "\n\n", "NA", "", "é", "x" * 50, '"', "tail\r\nend"]
    rows = [["".join(random.choices(pieces, k=random.randint(0, 4))) for _ in range(3)] for _ in range(400)]
    rows[50][1] = "long\n" * 900
    for i in range(2):
        with open(tmp_path / f"{i}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=ending).writerows([["k", "text", "more"], *([str(n), *r[1:]] for n, r in enumerate(rows))])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        got = rows_of(read_csv_text(spark, str(tmp_path), ["k", "text", "more"]).collect())
        assert csv_records(spark, str(tmp_path)).count() == 800
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == rows_of([(str(n), *(None if v in ("", "NA") else v for v in r[1:])) for n, r in enumerate(rows)] * 2)


def test_plain_reading_and_headers(spark):
    path = new_run_folder(spark, "csv")
    spark.createDataFrame([("a", "5\" pipe"), ("b\nc", None)], "x string, y string").write.option("header", True).option("escape", '"').csv(path)
    assert rows_of(read_csv_text(spark, path).collect()) == rows_of(read_csv_text(spark, path, split=False).collect())
    with pytest.raises(ValueError, match="header"):
        read_csv_text(spark, path, ["y", "x"])
