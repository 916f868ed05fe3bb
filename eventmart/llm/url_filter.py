"""URL filtering by given host and path rules and by mined association rules.

FP-growth finds the combinations of URL tokens that go with a label. Rules
with enough support, confidence and lift judge the URLs that no given rule fits.
Tokens that only ever occur together are mined as one.
Each mined rule is indexed under its rarest token, so a URL meets only rules it
may satisfy, however common its other tokens are.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host and path of a URL, from its first "://" on.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

ALLOW, BLOCK = "allow", "block"


def host(url: Column) -> Column:
    """The URL's host in lower case (A-Z only), port and user included; empty without ``://`` or URL."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """The URL's path up to its query or fragment; empty without ``://`` or URL."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def tokens(url: Column) -> Column:
    """The distinct tokens of a URL: every domain it lies in, the words of its path and its query's keys."""
    names = F.split(host(url), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(names)),
        lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(names, -i, i), ".")),
    )
    words = F.transform(F.regexp_extract_all(F.lower(path(url)), F.lit(r"[a-z][a-z0-9_-]+"), 0), lambda w: F.concat(F.lit("path:"), w))
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), 1), lambda k: F.concat(F.lit("key:"), k))
    return F.coalesce(F.array_distinct(F.concat(domains, words, keys)), F.array().cast("array<string>"))


def given_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as struct(rule, verdict); null if none does.

    A rule is a host followed by the start of a path, with a verdict. It fits its host
    and all subdomains.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        inside = (host == name) | host.endswith("." + name)
        fits.append(F.when(inside & path.startswith(slash + start), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def inseparable(urls: DataFrame, least: int) -> DataFrame:
    """Groups of tokens found in exactly the same URLs: token (the first of each group) and tokens.

    ``urls`` has url and tokens. Only tokens in ``least`` or more rows count, so
    that there are no more groups than all tokens divided by ``least``. Sets of
    URLs are compared by their size and the sum of their hashes.
    """
    held = urls.select(F.xxhash64("url").cast("decimal(38,0)").alias("id"), F.explode("tokens").alias("token"))
    uses = held.groupBy("token").agg(F.count("*").alias("n"), F.sum("id").alias("ids")).filter(F.col("n") >= least)
    return uses.groupBy("n", "ids").agg(F.min("token").alias("token"), F.collect_set("token").alias("tokens")).select("token", "tokens")


def mined_rules(labelled: DataFrame, support: float = 0.002, confidence: float = 0.5, lift: float = 2.0, least: int = 20) -> DataFrame:
    """Token combinations that go with a verdict: antecedent, verdict and confidence.

    ``labelled`` has columns url and verdict (allow or block); rows without
    either are ignored. A rule needs ``support`` (share of labelled URLs that
    show it, but ``least`` URLs in any case, so that few labels prove nothing),
    ``confidence`` and ``lift``: how many times more often its verdict holds
    for its URLs than at large. With a lift of two, rules speak for the rarer
    verdict only. Of antecedents that hold for the same URLs, the one with all
    their tokens is returned where those tokens never occur apart.
    """
    known = labelled.filter("url is not null and verdict is not null").select("url", "verdict", tokens(F.col("url")).alias("tokens"))
    size = max(1, known.count())
    support = min(1.0, max(support, least / size))
    groups = inseparable(known, max(least, ceil(support * size)))
    # Bounded by the support: no more than the average tokens of a URL divided by it.
    mined = [r["token"] for r in groups.select("token").collect()]
    verdict = F.array(F.concat(F.lit("verdict:"), "verdict"))
    items = known.select(F.concat(F.array_intersect("tokens", F.lit(mined).cast("array<string>")), verdict).alias("items"))
    growth = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence)
    rules = growth.fit(items).associationRules
    rules = rules.filter(F.col("consequent")[0].startswith("verdict:") & (F.col("lift") >= lift))
    rules = rules.select("antecedent", F.expr("substring(consequent[0], 9)").alias("verdict"), "confidence")
    whole = rules.select("*", F.explode("antecedent").alias("token")).join(groups, "token")
    whole = whole.groupBy("antecedent", "verdict", "confidence").agg(F.flatten(F.collect_list("tokens")).alias("all"))
    return whole.select(F.array_sort("all").alias("antecedent"), "verdict", "confidence")


def mined_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the most confident mined rule for each distinct URL that satisfies any.

    Of equally confident rules one that blocks wins.
    """
    items = urls.select("url").distinct().select("url", tokens(F.col("url")).alias("tokens"))
    words = rules.select(F.explode("antecedent").alias("token")).distinct()
    uses = items.select(F.explode("tokens").alias("token")).groupBy("token").count().join(words, "token")
    held = rules.select("*", F.explode("antecedent").alias("token")).join(uses, "token")
    index = held.groupBy("antecedent", "verdict", "confidence").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    met = items.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    met = met.filter(F.size(F.array_except("antecedent", "tokens")) == 0)
    return met.groupBy("url").agg(F.max(F.struct("confidence", "verdict")).alias("best")).select("url", "best.verdict")


def judged(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]], **limits: float) -> DataFrame:
    """Every page's URL with its host, path, given rule (if any) and verdict.

    Returns page_id, host, path, rule and verdict, one row for each input row.
    Given ``rules`` come first, then those that ``mined_rules`` finds under its ``limits``; a URL that neither fits is
    allowed, as is a null one. Repeated URLs share their verdict.
    """
    url = F.col("url")
    found = mined_verdicts(pages.filter("url is not null"), mined_rules(labelled, **limits))
    rows = pages.select("page_id", "url", host(url).alias("host"), path(url).alias("path"))
    rows = rows.withColumn("given", given_rule(F.col("host"), F.col("path"), rules))
    return rows.join(found, "url", "left").select(
        "page_id", "host", "path", F.col("given.rule").alias("rule"), F.coalesce("given.verdict", "verdict", F.lit(ALLOW)).alias("verdict")
    )
