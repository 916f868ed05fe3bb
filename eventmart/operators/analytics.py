"""Reports over the silver and gold tables.

Every report is a grouped aggregation whose partial aggregates are combined
per task before the shuffle, so a hot user, product or day adds one partial
row per task rather than a skewed partition. Distinct counts are planned by
Spark as a two-level aggregation on (group, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.keys import UUID_TEXT, digest_key, pack_hex, unpack_hex, utc_text
from eventmart.operators.cleaning import typed_events
from eventmart.operators.ordering import slice_seconds, time_slice


def _is(t: str):
    return F.col("event_type") == t


def daily_funnel(silver: DataFrame) -> DataFrame:
    """Per day: events and distinct users at view, cart and purchase, and buyers / viewers."""
    return (
        silver.groupBy("event_date")
        .agg(
            F.count_if(_is("view")).alias("views"),
            F.count_if(_is("cart")).alias("carts"),
            F.count_if(_is("purchase")).alias("purchases"),
            F.count_distinct(F.when(_is("view"), F.col("user_id"))).alias("viewers"),
            F.count_distinct(F.when(_is("cart"), F.col("user_id"))).alias("carters"),
            F.count_distinct(F.when(_is("purchase"), F.col("user_id"))).alias("buyers"),
        )
        .withColumn("conversion", F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")))
    )


def conversion_by_category(silver: DataFrame) -> DataFrame:
    """Per category id (NULL as a group): views, carts, purchases, products and purchases / views."""
    return (
        silver.groupBy("category_id")
        .agg(
            F.count_if(_is("view")).alias("views"),
            F.count_if(_is("cart")).alias("carts"),
            F.count_if(_is("purchase")).alias("purchases"),
            F.count_distinct("product_id").alias("products"),
        )
        .withColumn("conversion", F.when(F.col("views") > 0, F.col("purchases") / F.col("views")))
    )


def daily_active_users(silver: DataFrame) -> DataFrame:
    """Per day: exact distinct users, distinct non-NULL sessions and events."""
    return silver.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("user_session").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
    )


def money(price: str) -> Column:
    """A price as an exact decimal of eight places, so that totals don't depend on the order of summing.

    Prices of 10^20 or more are taken for errors and become NULL, which totals leave out.
    """
    return F.col(price).try_cast("decimal(28,8)")


def approx_daily_active_users(silver: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per day: HyperLogLog estimates of distinct users and sessions, exact events.

    Sketches merge without a shuffle of the values themselves, so the cost does
    not grow with the number of distinct users; repeats never change a sketch.
    Sketches skip empty text, so sessions get a character in front.
    """

    def sketch(c: str | Column):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("bigint")

    return silver.groupBy("event_date").agg(
        sketch("user_id").alias("approx_users"),
        sketch(F.concat(F.lit("="), "user_session")).alias("approx_sessions"),
        F.count(F.lit(1)).alias("events"),
    )


def session_summary(silver: DataFrame) -> DataFrame:
    """One row per (session, user): span, events, distinct products, purchases and their value."""
    purchase_price = F.when(_is("purchase"), money("price"))
    return (
        silver.where(F.col("user_session").isNotNull())
        .groupBy("user_session", "user_id")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("product_id").alias("products"),
            F.count_if(_is("purchase")).alias("purchases"),
            F.try_sum(purchase_price).alias("_value"),
        )
        .select(
            "user_session", "user_id", "session_start", "session_end",
            (F.unix_seconds("session_end") - F.unix_seconds("session_start")).cast("bigint").alias("duration_seconds"),
            "events", "products", "purchases",
            F.coalesce(F.col("_value"), F.lit(0)).cast("double").alias("purchase_value"),
        )
    )


def cart_abandonment(silver: DataFrame) -> DataFrame:
    """Per session date: sessions with a cart event, those without a purchase, and their share."""
    sessions = (
        silver.where(F.col("user_session").isNotNull())
        .groupBy("user_session", "user_id")
        .agg(
            F.min("event_time").alias("_start"),
            F.max(_is("cart").cast("int")).alias("_cart"),
            F.max(_is("purchase").cast("int")).alias("_buy"),
        )
    )
    return (
        sessions.where(F.col("_cart") == 1)
        .groupBy(F.to_date("_start").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("carting_sessions"),
            F.count_if(F.coalesce(F.col("_buy"), F.lit(0)) == 0).alias("abandoned"),
        )
        .withColumn("abandonment_rate", F.col("abandoned") / F.col("carting_sessions"))
    )


def top_products_daily(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased products per day, ties to the smaller id, ranks 1..k.

    Counts are aggregated first, so the ranking window sees one row per
    (day, product) rather than one per purchase.
    """
    counts = (
        silver.where(_is("purchase"))
        .groupBy("event_date", "product_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("purchases").desc(), F.col("product_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("event_date", F.col("rank").cast("int"), "product_id", "purchases")
    )


def cohort_retention(users: DataFrame, silver: DataFrame) -> DataFrame:
    """Weekly retention: users by week of first event, active users per later week.

    Activity is first reduced to distinct (user, week) pairs, then joined to
    the user dimension on the user key.
    """
    cohorts = users.select("user_id", F.date_trunc("week", "first_event_date").cast("date").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = silver.select("user_id", F.date_trunc("week", "event_date").cast("date").alias("week")).distinct()
    offsets = (
        active.join(cohorts, "user_id")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .where(F.col("week_offset") >= 0)
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return offsets.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active_users", "cohort_size",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def version_sales(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """Per product version: views, purchases and purchase revenue of its facts, and days in force."""
    per_version = facts.where(F.col("product_sk").isNotNull()).groupBy("product_sk").agg(
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("purchase")).alias("purchases"),
        F.try_sum(F.when(_is("purchase"), money("price_at_event"))).alias("_rev"),
    )
    days = (F.unix_micros("valid_to") - F.unix_micros("valid_from")) / F.lit(86_400_000_000.0)
    return versions.join(per_version, "product_sk", "left").select(
        "product_sk", "product_id", "price", "valid_from",
        F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("revenue"),
        days.alias("days_in_force"),
    )


def category_names(categories: DataFrame) -> DataFrame:
    """One code with its two levels per category id: the smallest code other than 'unknown', else 'unknown'."""
    names = ("category_code", "category_l1", "category_l2")
    known = F.when(F.col("category_code") != "unknown", F.struct(*names))
    best = categories.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(F.min(known).alias("_best"))
    return best.select("category_id", *[F.coalesce(F.col(f"_best.{c}"), F.lit("unknown")).alias(c) for c in names])


def revenue_by_category_brand(facts: DataFrame, versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Purchase revenue by top-level category and brand of the version in force at each purchase.

    Purchases are pre-aggregated per version before the joins, so the joins
    see one row per version instead of one per purchase. Prices are summed as
    decimals with all their digits, and only the total is rounded to the cent.
    """
    per_version = (
        facts.where(_is("purchase") & F.col("product_sk").isNotNull())
        .groupBy("product_sk")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ver = versions.select("product_sk", "category_id", "brand", money("price").alias("_p"))
    l1 = category_names(categories).select("category_id", "category_l1")
    return (
        per_version.join(ver, "product_sk")
        .join(l1, "category_id", "left")
        .groupBy(F.coalesce(F.col("category_l1"), F.lit("unknown")).alias("category_l1"), "brand")
        .agg(
            F.sum("_n").cast("bigint").alias("purchases"),
            F.round(F.coalesce(F.try_sum(F.try_multiply("_p", "_n")), F.lit(0)), 2).cast("double").alias("revenue"),
        )
    )


def category_code_conflicts(silver: DataFrame) -> DataFrame:
    """Category ids seen with two or more codes: the codes, their number and the id's events."""
    per_code = (
        silver.where(F.col("category_id").isNotNull())
        .groupBy("category_id", "category_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_code.groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("n_codes"),
            F.array_sort(F.collect_list("category_code")).alias("codes"),
            F.sum("_n").cast("bigint").alias("events"),
        )
        .where(F.col("n_codes") >= 2)
    )


def event_ids(silver: DataFrame) -> DataFrame:
    """The content-derived id of every silver event: SHA-256 of user|product|time."""
    return silver.select(
        "user_id", "product_id", "event_time", "event_type",
        digest_key("user_id", "product_id", utc_text("event_time")).alias("event_id"),
    )


def event_id_collisions(facts: DataFrame) -> DataFrame:
    """Event ids shared by several facts, with their distinct types and session count."""
    return (
        facts.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("event_type")).alias("event_types"),
            F.count_distinct("user_session").alias("sessions"),
        )
        .where(F.col("n_rows") >= 2)
    )


def silver_fact_reconciliation(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Per event date: silver rows, fact rows, facts without a version, and whether counts agree."""
    s = silver.groupBy("event_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    f = facts.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_if(F.col("product_sk").isNull()).alias("unmatched_facts")
    )
    return s.join(f, "event_date", "full").select(
        "event_date",
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce("unmatched_facts", F.lit(0)).cast("bigint").alias("unmatched_facts"),
        (F.coalesce("silver_rows", F.lit(0)) == F.coalesce("fact_rows", F.lit(0))).alias("passed"),
    )


def history_category_orphans(history: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids used by the history that the category dimension lacks."""
    per_id = (
        history.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("history_rows"), F.count_distinct("product_id").alias("products"))
    )
    known = categories.select("category_id").distinct()
    return per_id.join(known, "category_id", "left_anti")


def late_arrival_report(late: DataFrame, event_time: str = "event_time", arrived: str = "arrived_at") -> DataFrame:
    """Late lines by UTC arrival day and lateness band, with the largest lateness in hours."""
    secs = F.unix_micros(arrived) - F.unix_micros(event_time)
    hour = 3_600_000_000
    band = (
        F.when(F.col(event_time).isNull(), "unreadable_time")
        .when(secs < 0, "early")
        .when(secs < hour, "under_1h")
        .when(secs < 24 * hour, "1h_to_1d")
        .when(secs < 7 * 24 * hour, "1d_to_7d")
        .otherwise("over_7d")
    )
    return (
        late.select(F.to_date(arrived).alias("arrival_date"), band.alias("band"), (secs / F.lit(float(hour))).alias("_h"))
        .groupBy("arrival_date", "band")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("_h").alias("max_lateness_hours"))
    )


def replay_counts(late: DataFrame, raw: DataFrame, columns, arrived: str = "arrived_at") -> DataFrame:
    """Per UTC arrival day: late lines, those equal (NULL-safely, on ``columns``) to a raw line, and the rest.

    The distinct late lines are semi-joined into the raw lines, so the large
    raw table is shuffled once and never deduplicated; the matches, no more
    than the distinct late lines, are then joined back to every late line.
    """

    def same(a: DataFrame, b: DataFrame):
        cond = None
        for c in columns:
            e = a[c].eqNullSafe(b[c])
            cond = e if cond is None else cond & e
        return cond

    keys = late.select(*columns).distinct()
    lines = raw.select(*columns)
    seen = keys.join(lines, same(keys, lines), "left_semi").withColumn("_seen", F.lit(True))
    joined = late.join(seen, same(late, seen), "left").select(F.to_date(late[arrived]).alias("arrival_date"), "_seen")
    return (
        joined.groupBy("arrival_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_seen").isNotNull()).alias("replays"))
        .withColumn("new_lines", F.col("lines") - F.col("replays"))
    )


def user_date_mismatch(users: DataFrame) -> DataFrame:
    """Published user rows whose first-event date is not the UTC date of their first-event instant."""
    utc = F.to_date("first_event_ts")
    return (
        users.where(F.col("first_event_ts").isNotNull() & (F.col("first_event_date") != utc))
        .select(
            "user_id", "first_event_date", "first_event_ts", utc.alias("utc_date"),
            F.datediff("first_event_date", utc).cast("int").alias("day_shift"),
        )
    )


def user_dimension_drift(published: DataFrame, merged: DataFrame) -> DataFrame:
    """Published users whose merged first instant or date differs from any of their published rows.

    Each published row is compared with the merged row on the user key and the
    verdicts are reduced per user, so no user's rows are ever gathered together.
    """
    m = merged.select("user_id", F.col("first_event_ts").alias("merged_ts"), F.col("first_event_date").alias("merged_date"))
    same = F.col("first_event_ts").eqNullSafe(F.col("merged_ts")) & F.col("first_event_date").eqNullSafe(F.col("merged_date"))
    return (
        published.join(m, "user_id")
        .groupBy("user_id")
        .agg(
            F.min("first_event_ts").alias("published_ts"),
            F.min("first_event_date").alias("published_date"),
            F.first("merged_ts").alias("merged_ts"),
            F.first("merged_date").alias("merged_date"),
            F.count(F.lit(1)).alias("published_rows"),
            F.max((~same).cast("int")).alias("_differs"),
        )
        .where(F.col("_differs") == 1)
        .select("user_id", "published_ts", "published_date", "merged_ts", "merged_date", "published_rows")
    )


def user_activity(silver: DataFrame, as_of=None) -> DataFrame:
    """Per user: recency, frequency and purchase value, the usual inputs to buyer segments.

    ``recency_days`` counts whole days from the user's last event to ``as_of``
    (by default the last event instant in the data, found by one aggregate).
    Users are reduced in one partially combined aggregation, so a very active
    user costs one partial row per task.
    """
    if as_of is None:
        as_of = silver.agg(F.max("event_time")).first()[0]
    end = F.lit(as_of).cast("timestamp")
    buy = F.col("event_type") == "purchase"
    per_user = silver.groupBy("user_id").agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct("user_session").alias("sessions"),
        F.count_if(buy).alias("purchases"),
        F.try_sum(F.when(buy, money("price"))).alias("_value"),
    )
    return per_user.select(
        "user_id", "first_event", "last_event",
        F.floor((F.unix_seconds(end) - F.unix_seconds("last_event")) / 86400).cast("bigint").alias("recency_days"),
        "events", "active_days", "sessions", "purchases",
        F.coalesce(F.col("_value"), F.lit(0)).cast("double").alias("purchase_value"),
    )


def flat_events(facts: DataFrame, versions: DataFrame, categories: DataFrame, users: DataFrame) -> DataFrame:
    """Every fact with its product version, the version's category names and its user's first date.

    Facts are by far the largest table, so they are shuffled only once, by
    slices of time: each slice is sent the versions and users that occur in it.
    Their ids, digests of user, product and time, don't compress, so they are
    made again afterwards where the version tells the product. The rows come out
    dealt by time, ready to be written by date.
    """
    names, about = ("category_code", "category_l1", "category_l2"), ("product_id", "brand", "category_id", "version_price")
    products = versions.select("product_sk", "product_id", "brand", "category_id", F.col("price").alias("version_price"))
    products = products.join(category_names(categories), "category_id", "left").select("product_sk", F.struct(*about, *names).alias("_product"))
    event = [pack_hex("user_session", UUID_TEXT).alias("user_session"), "event_time", "event_type", "price_at_event", "event_date"]
    event.append(F.when(F.col("product_sk").isNull(), F.col("event_id")).alias("event_id"))
    piece = time_slice("event_time", slice_seconds(facts, "event_time")).alias("_slice")
    rows = facts.select(piece, "product_sk", "user_id", F.struct(*event).alias("_event"))
    for key, table in (("product_sk", products), ("user_id", users.select("user_id", "first_event_date"))):
        used = facts.select(piece, key).distinct().join(table, key)
        rows = rows.unionByName(used, allowMissingColumns=True)
    rows = rows.repartition("_slice")

    def told(value: str, key: str) -> Column:
        # What is known of a key comes before its facts.
        so_far = Window.partitionBy("_slice", key).orderBy(F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
        return F.last(value, ignorenulls=True).over(so_far)

    rows = rows.withColumn("_product", told("_product", "product_sk")).withColumn("first_event_date", told("first_event_date", "user_id"))
    event_id = F.coalesce("_event.event_id", digest_key("user_id", "_product.product_id", utc_text("_event.event_time")))
    return rows.where("_event IS NOT NULL").select(
        event_id.alias("event_id"), "user_id", unpack_hex("_event.user_session", UUID_TEXT).alias("user_session"),
        "_event.event_time", "_event.event_type", "_event.price_at_event", "_event.event_date", *[f"_product.{c}" for c in about],
        *[F.coalesce(f"_product.{c}", F.lit("unknown")).alias(c) for c in names], "first_event_date",
    )


def restated_days(first: DataFrame, late: DataFrame, arrived: str = "arrived_at") -> DataFrame:
    """Per event date, the figures before and after late lines, and the last day that changed them.

    Both inputs are raw event lines. One aggregation over all of them drops
    repeated rows and tells which rows only the late lines brought, and when
    each of those first arrived.
    """
    columns = [c for c in first.columns if c != arrived]
    known = first.select(*columns, F.lit(True).alias("_known"), F.lit(None).cast("timestamp").alias("_arrived"))
    lines = known.unionByName(late.select(*columns, F.lit(False).alias("_known"), F.col(arrived).alias("_arrived")))
    rows = lines.transform(typed_events).groupBy(*columns).agg(F.bool_or("_known").alias("_known"), F.min("_arrived").alias("_arrived"))
    known, bought, price = F.col("_known"), _is("purchase"), money("price")

    def revenue(of: Column) -> Column:
        return F.coalesce(F.try_sum(F.when(of, price)), F.lit(0)).cast("double")

    return rows.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count_if(known).alias("events_before"),
        F.count(F.lit(1)).alias("events_after"),
        F.count_if(known & bought).alias("purchases_before"),
        F.count_if(bought).alias("purchases_after"),
        revenue(known & bought).alias("revenue_before"),
        revenue(bought).alias("revenue_after"),
        F.to_date(F.max(F.when(~known, F.col("_arrived")))).alias("settled_on"),
    )


def basket_items(silver: DataFrame) -> DataFrame:
    """The distinct products that each user bought in each session."""
    bought = silver.where(_is("purchase") & F.col("user_session").isNotNull())
    return bought.select("user_session", "user_id", "product_id").distinct()


def bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much more often than chance they do.

    ``items`` are those of ``basket_items``, best read from a written table, as
    they are used four times.
    """
    basket = ["user_session", "user_id"]
    total = items.select(*basket).distinct().count()
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    one, other = (items.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = one.join(other, basket).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"), F.col("_n").alias(f"baskets_{side}")), f"product_{side}")
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = (F.col("baskets").cast("double") * total / by_chance).alias("lift")
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift)


def ordered_funnel(silver: DataFrame, limit: str = "30 minutes") -> DataFrame:
    """Per product, how many journeys viewed it, then put it in the cart, then bought it, in this order and within ``limit``.

    A journey is what one user did with one product in one session. Each carries
    three times along its ordered events: its latest view, and the latest view
    that a cart has followed. The latest view leaves the most time, so no other
    need be remembered. Events of one instant count as in order.
    """
    journey = ["user_session", "user_id", "product_id"]
    steps = silver.where(F.col("user_session").isNotNull() & F.col("event_type").isin("view", "cart", "purchase"))
    steps = steps.select(*journey, "event_type", "event_time").distinct()
    so_far = Window.partitionBy(*journey).orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_time = F.col("event_time") <= F.col("_view") + F.expr(f"INTERVAL {limit}")
    steps = steps.withColumn("_view", F.max(F.when(_is("view"), F.col("event_time"))).over(so_far))
    steps = steps.withColumn("_carted", F.max(F.when(_is("cart"), F.col("_view"))).over(so_far))
    bought_in_time = F.col("event_time") <= F.col("_carted") + F.expr(f"INTERVAL {limit}")

    def any_of(condition: Column) -> Column:
        return F.coalesce(F.bool_or(condition), F.lit(False))

    journeys = steps.groupBy(*journey).agg(
        any_of(_is("view")).alias("viewed"),
        any_of(_is("cart") & in_time).alias("carted"),
        any_of(_is("purchase") & bought_in_time).alias("purchased"),
    )
    counts = journeys.where("viewed").groupBy("product_id").agg(*[F.count_if(F.col(c)).alias(c) for c in ("viewed", "carted", "purchased")])
    return counts.withColumn("conversion", F.col("purchased") / F.col("viewed"))
