"""Data-quality checks, profiles and gates.

Each check is one aggregation over the table (several checks of one table fuse
into one scan) and returns a small DataFrame of results. Only these result rows
ever reach the Spark driver, to decide whether a stage may publish.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class GateFailure(Exception):
    """A quality gate stopped a stage, so its table stayed as it was; names the table and the failed checks."""

    def __init__(self, name: str, checks: Sequence[tuple[str, str, int, bool]]):
        self.name, self.checks = name, list(checks)
        failed = [f"{check} on {subject} (observed {seen})" for check, subject, seen, passed in checks if not passed]
        super().__init__(f"{name}: {', '.join(failed) or 'a table it is built from was held back'}")


RAW_COLUMNS = (
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session",
)


def row_counts(tables: Mapping[str, DataFrame], min_rows: int = 1) -> DataFrame:
    """One row per table: its row count, the minimum and whether it is met."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "row_count", F.lit(min_rows).cast("bigint").alias("min_rows"),
        (F.col("row_count") >= min_rows).alias("passed"),
    )


def compare_columns(columns: Sequence[str], expected: Sequence[str] = RAW_COLUMNS) -> tuple[list[str], list[str]]:
    """Expected names absent from ``columns`` and names not expected, both sorted; case-sensitive."""
    return sorted(set(expected) - set(columns)), sorted(set(columns) - set(expected))


def schema_check(spark: SparkSession, tables: Mapping[str, DataFrame], expected: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Compare column names with the expected ones, case-sensitively; only missing names fail."""
    exp = sorted(expected)
    rows = []
    for name, df in tables.items():
        missing, extra = compare_columns(df.columns, expected)
        rows.append((name, exp, sorted(df.columns), missing, extra, not missing))
    schema = "table_name string, expected array<string>, actual array<string>, missing array<string>, extra array<string>, passed boolean"
    return spark.createDataFrame(rows, schema)


def not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: NULL count, row count and whether there are no NULLs, in one scan.

    A column the table lacks is an error, never a pass.
    """
    absent = [c for c in cols if c not in df.columns]
    if absent:
        raise ValueError(f"columns not in table: {absent}")
    wide = df.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return wide.select(F.expr(f"stack({len(cols)}, {stack}) as (column_name, null_count)"), "total").select(
        "column_name", "null_count", "total", (F.col("null_count") == 0).alias("passed")
    )


def duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct key tuples (NULL as a value) and their difference, as one row.

    Tasks hold the distinct tuples of all their rows, so several text columns
    are held as one SHA-256 digest. Each text goes in with its length, which
    keeps NULL, empty text and the borders between columns apart.
    """
    texts = [c for c in keys if isinstance(df.schema[c].dataType, T.StringType)]
    values: list = list(keys)
    if len(texts) > 1:
        sized = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in texts]
        values = [F.unhex(F.sha2(F.concat(*sized), 256)).alias("_texts"), *[c for c in keys if c not in texts]]
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.struct(*values)).alias("distinct_keys"),
    ).select(
        "total_rows", "distinct_keys", (F.col("total_rows") - F.col("distinct_keys")).alias("duplicates"),
        (F.col("total_rows") == F.col("distinct_keys")).alias("passed"),
    )


def primary_key(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct key values (NULL counted once), NULL keys, uniqueness and completeness."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct(F.struct(key)).alias("distinct"),
        F.count_if(F.col(key).isNull()).alias("nulls"),
    ).select(
        "total", "distinct", "nulls",
        (F.col("distinct") == F.col("total")).alias("is_unique"),
        (F.col("nulls") == 0).alias("is_non_null"),
        ((F.col("distinct") == F.col("total")) & (F.col("nulls") == 0)).alias("passed"),
    )


def foreign_key(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL key and those whose key the parent lacks, as one row.

    The child is first reduced to one row per key value (combined per task
    before the shuffle), so a hot key costs nothing extra in the join.
    """
    per_key = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    return per_key.join(keys, "_k", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
    ).withColumn("passed", F.col("orphans") == 0)


def _pct(n, rows):
    return F.when(rows > 0, F.round(F.lit(100.0) * n / rows, 2)).otherwise(F.lit(0.0))


SKETCH_TYPES = (T.IntegerType, T.LongType)


def distinct_sketch(col: str, dtype: T.DataType, lg_k: int = 12) -> Column:
    """HyperLogLog sketch of a column's non-NULL values (DataSketches, ~1.6% error at lg_k 12).

    One compact binary buffer per group that merges across tasks, so it stays
    cheap for many columns and very large tables. Sketches skip empty text, so
    every text gets a character in front.
    """
    c = F.col(col) if isinstance(dtype, SKETCH_TYPES) else F.concat(F.lit("="), F.col(col).cast("string"))
    return F.hll_sketch_agg(c, lg_k)


def approx_distinct(col: str, dtype: T.DataType, lg_k: int = 12) -> Column:
    """Estimated number of distinct non-NULL values of a column."""
    return F.coalesce(F.hll_sketch_estimate(distinct_sketch(col, dtype, lg_k)), F.lit(0))


def profile_measures(schema: T.StructType, lg_k: int = 12) -> dict[str, Column]:
    """The aggregates that a profile of a table with this schema needs."""
    measures = {"_rows": F.count(F.lit(1))}
    for i, field in enumerate(schema):
        measures[f"_n{i}"] = F.count_if(F.col(field.name).isNull())
        measures[f"_d{i}"] = approx_distinct(field.name, field.dataType, lg_k)
    return measures


def profile_rows(measured: DataFrame, schema: T.StructType) -> DataFrame:
    """The profile of a table with this schema from the one row of its ``profile_measures``."""
    stack = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', _n{i}, _d{i}" for i, f in enumerate(schema))
    long = measured.select(
        F.expr(f"stack({len(schema)}, {stack}) as (column_name, data_type, null_count, approx_distinct)"),
        F.col("_rows").alias("row_count"),
    )
    null_pct = _pct(F.col("null_count"), F.col("row_count"))
    return long.select(
        "column_name", "data_type", F.col("null_count").cast("bigint"),
        null_pct.alias("null_pct"),
        F.when(F.col("row_count") > 0, F.round(100.0 - null_pct, 2)).otherwise(F.lit(0.0)).alias("non_null_pct"),
        F.col("approx_distinct").cast("bigint"),
        F.col("row_count").cast("bigint"),
        F.lit(len(schema)).cast("int").alias("column_count"),
    )


def profile(df: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per column: type, NULL count and shares, approximate distinct values; plus table size.

    One scan for every column.
    """
    measures = profile_measures(df.schema, lg_k)
    return profile_rows(df.agg(*[c.alias(name) for name, c in measures.items()]), df.schema)


#: Size of a quantile sketch. Its quantiles are off by less than half a percent of the rows.
QUANTILE_K = 1600


def daily_profiles(df: DataFrame, date: str = "event_date", lg_k: int = 12) -> DataFrame:
    """One profile per day and column that adds up: counts, and sketches of distinct values and of amounts.

    Returns the date, column_name, row_count, null_count, distinct_values and
    amounts (a quantile sketch, for columns of doubles only).
    """
    fields = [f for f in df.schema if f.name != date]
    aggs = [F.count(F.lit(1)).alias("row_count")]
    parts = []
    for i, field in enumerate(fields):
        amounts = F.lit(None).cast("binary")
        if isinstance(field.dataType, T.DoubleType):
            aggs.append(F.kll_sketch_agg_double(field.name, QUANTILE_K).alias(f"_q{i}"))
            amounts = F.when(F.col(f"_n{i}") < F.col("row_count"), F.col(f"_q{i}"))
        aggs += [F.count_if(F.col(field.name).isNull()).alias(f"_n{i}"), distinct_sketch(field.name, field.dataType, lg_k).alias(f"_d{i}")]
        parts.append(
            F.struct(
                F.lit(field.name).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                F.col(f"_d{i}").alias("distinct_values"), amounts.alias("amounts"),
            )
        )
    wide = df.groupBy(date).agg(*aggs)
    return wide.select(date, "row_count", F.explode(F.array(*parts)).alias("p")).select(
        date, "p.column_name", "row_count", "p.null_count", "p.distinct_values", "p.amounts"
    )


def merged_profiles(profiles: DataFrame, period: Column) -> DataFrame:
    """Profiles of longer periods from stored ``daily_profiles`` alone, whose events aren't read again.

    Returns the period, column_name, row_count, null_count, approx_distinct (a
    value seen on several days counts once), median and p95.
    """
    merged = profiles.groupBy(period, "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("approx_distinct"),
        F.count("amounts").alias("_days"),
        F.kll_merge_agg_double("amounts").alias("_amounts"),
    )
    quantiles = [F.when(F.col("_days") > 0, F.kll_sketch_get_quantile_double("_amounts", F.lit(q))).alias(n) for n, q in (("median", 0.5), ("p95", 0.95))]
    return merged.select(*[c for c in merged.columns if not c.startswith("_")], *quantiles)


def profile_sampled(df: DataFrame, threshold: int = 2_000_000, fraction: float = 0.05, seed: int = 42, lg_k: int = 12) -> DataFrame:
    """Profile, from a row sample when the table has more than ``threshold`` rows.

    NULL counts from the sample are scaled up by ``1 / fraction`` (truncated and
    capped at the row count) and the shares follow from them. Distinct counts
    are those seen in the sample, not scaled: a distinct count does not grow
    linearly with the rows. ``sampled`` tells which mode was used.
    """
    rows = df.count()
    if rows <= threshold:
        return profile(df, lg_k).withColumn("sampled", F.lit(False)).withColumn("sample_rows", F.col("row_count"))
    sample = profile(df.sample(fraction=fraction, seed=seed), lg_k)
    scaled = F.least(F.floor(F.col("null_count") / F.lit(fraction)), F.lit(rows)).cast("bigint")
    null_pct = F.round(F.lit(100.0) * F.col("null_count") / F.lit(rows), 2)
    return (
        sample.withColumn("sample_rows", F.col("row_count"))
        .withColumn("null_count", scaled)
        .withColumn("row_count", F.lit(rows).cast("bigint"))
        .withColumn("null_pct", null_pct)
        .withColumn("non_null_pct", F.round(100.0 - F.col("null_pct"), 2))
        .withColumn("sampled", F.lit(True))
    )


def history_invariants(history: DataFrame, key: str = "product_id") -> DataFrame:
    """Per key: open rows, flag mismatches, empty intervals and overlapping pairs.

    Overlapping pairs are counted by a sweep, never by pairing rows: with the
    key's non-empty intervals ordered by start, interval j overlaps each earlier
    one that has not ended by its start, i.e. (j's position) minus (intervals
    ending at or before its start).
    """
    rows = history.distinct()
    empty = F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))
    flags = rows.groupBy(key).agg(
        F.count_if(F.col("valid_to").isNull()).alias("open_rows"),
        F.count_if(F.col("is_current") != F.col("valid_to").isNull()).alias("flag_mismatches"),
        F.count_if(empty).alias("empty_intervals"),
    )
    live = rows.where(~empty)
    sweep = live.select(key, F.col("valid_from").alias("t"), F.lit(1).alias("kind")).unionByName(
        live.where(F.col("valid_to").isNotNull()).select(key, F.col("valid_to").alias("t"), F.lit(0).alias("kind"))
    )
    w = Window.partitionBy(key).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = sweep.select(
        key, "kind",
        F.sum(1 - F.col("kind")).over(w).alias("_ended"),
        (F.sum("kind").over(w) - 1).alias("_pos"),
    )
    overlaps = swept.where(F.col("kind") == 1).groupBy(key).agg(F.sum(F.col("_pos") - F.col("_ended")).alias("overlaps"))
    return flags.join(overlaps, key, "left").select(
        key, "open_rows", "flag_mismatches", "empty_intervals",
        F.coalesce(F.col("overlaps"), F.lit(0)).cast("bigint").alias("overlaps"),
    ).withColumn(
        "passed",
        (F.col("open_rows") == 1) & (F.col("flag_mismatches") == 0) & (F.col("empty_intervals") == 0) & (F.col("overlaps") == 0),
    )


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def stage_report(spark: SparkSession, stage: str, checks: Sequence[tuple[str, str, int, bool]]) -> DataFrame:
    """A stage's check rows plus its 'overall' verdict (observed = failing checks)."""
    failing = sum(1 for c in checks if not c[3])
    rows = [(stage, n, s, int(o), bool(p)) for n, s, o, p in checks]
    rows.append((stage, "overall", "*", failing, failing == 0))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
