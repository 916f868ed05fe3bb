"""DuckDB SQL that states what the cleaning jobs return, over tables registered by name.

Tests run these statements over the same Parquet tables and compare them with
the Spark jobs. Timestamps come out as UTC wall-clock values without a zone.
"""

# Typing of the raw text columns: a strict shape test, then a non-failing cast.
TYPED_SQL = {
    "event_time": r"""CASE WHEN regexp_full_match(event_time, '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)( UTC|Z|[+-]\d{2}:\d{2})?')
     THEN timezone('UTC', try_cast(
          regexp_extract(event_time, '^(\d{4}-\d{2}-\d{2})', 1) || 'T' ||
          regexp_extract(event_time, '[ T](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 1) ||
          CASE WHEN regexp_matches(event_time, '[+-]\d{2}:\d{2}$') THEN right(event_time, 6) ELSE '+00:00' END
          AS TIMESTAMPTZ)) END""",
    "product_id": r"CASE WHEN regexp_full_match(product_id, '[+-]?\d+') THEN try_cast(product_id AS BIGINT) END",
    "category_id": r"CASE WHEN regexp_full_match(category_id, '[+-]?\d+') THEN try_cast(category_id AS BIGINT) END",
    "price": r"CASE WHEN regexp_full_match(price, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(price AS DOUBLE) END",
    "user_id": r"CASE WHEN regexp_full_match(user_id, '[+-]?\d+') THEN try_cast(user_id AS BIGINT) END",
}

RAW_NINE = "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session"


def typed_sql(table: str, *more: str) -> str:
    """The typed rows of an event-line table, with ``more`` of its columns as they are."""
    cols = [f"{TYPED_SQL[c]} AS {c}" if c in TYPED_SQL else c for c in [*RAW_NINE.split(", "), *more]]
    return f"SELECT {', '.join(cols)} FROM {table}"


def silver_sql(table: str, *more: str) -> str:
    """Silver rows cleaned from an event-line table (or a UNION of several), distinct with ``more`` of its columns."""
    return f"""
SELECT DISTINCT event_time,
       trim(lower(event_type), ' ') AS event_type,
       product_id, category_id,
       trim(lower(coalesce(category_code, 'unknown')), ' ') AS category_code,
       trim(lower(coalesce(brand, 'unknown')), ' ') AS brand,
       price, user_id,
       trim(lower(user_session), ' ') AS user_session,
       CAST(event_time AS DATE) AS event_date{"".join(f", {c}" for c in more)}
FROM ({typed_sql(table, *more)}) t
WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
"""


# Silver rows of the first delivery, as a CTE body.
SILVER_SQL = silver_sql("raw_events")

# Silver rows over both deliveries.
SILVER_ALL_SQL = silver_sql(f"(SELECT {RAW_NINE} FROM raw_events UNION ALL SELECT {RAW_NINE} FROM late_events)")

# One observation per (product, instant): the greatest (price, brand, category_id), NULL lowest.
OBSERVATIONS_SQL = f"""
SELECT product_id, event_time,
       arg_max(price, (price IS NOT NULL, coalesce(price, 0), brand IS NOT NULL, coalesce(brand, ''), category_id IS NOT NULL, coalesce(category_id, 0))) AS price,
       arg_max(brand, (price IS NOT NULL, coalesce(price, 0), brand IS NOT NULL, coalesce(brand, ''), category_id IS NOT NULL, coalesce(category_id, 0))) AS brand,
       arg_max(category_id, (price IS NOT NULL, coalesce(price, 0), brand IS NOT NULL, coalesce(brand, ''), category_id IS NOT NULL, coalesce(category_id, 0))) AS category_id
FROM ({SILVER_SQL}) s GROUP BY product_id, event_time
"""

# Observations flagged where a version starts.
FLAGGED_SQL = f"""
SELECT *, CASE WHEN lag(event_time) OVER w IS NULL THEN 1
               WHEN lag(price) OVER w IS NOT DISTINCT FROM price
                AND lag(brand) OVER w IS NOT DISTINCT FROM brand
                AND lag(category_id) OVER w IS NOT DISTINCT FROM category_id THEN 0
               ELSE 1 END AS chg
FROM ({OBSERVATIONS_SQL}) o
WINDOW w AS (PARTITION BY product_id ORDER BY event_time)
"""
