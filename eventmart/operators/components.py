"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has long columns a and b; self-links and repeats are allowed, and
    rows with a null end are ignored. Returns node and root, one row for each
    node that has a link to another. Every round ties each node's neighbours to
    the smallest of them, first the larger ones and then the smaller, which
    halves long chains, and writes the links so that lost executors cost no
    more than the round. No step gathers a node's neighbours in memory.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = checkpointed(links), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a <> b")
        links = checkpointed(smaller.union(least.select("a", "root")).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def linked(members: DataFrame, member: str, place: str) -> DataFrame:
    """Members that share a place, directly or through others: member, group (its smallest member) and size.

    ``members`` has one row for each sighting of a long ``member`` at a
    ``place``. Places that are NULL link nobody, and a member without links is
    a group of its own; rows without a member are ignored. Everyone at a place
    is linked to its smallest member only, so a crowded place adds one link for
    each of its members, not one for each pair.
    """
    seen = members.where(F.col(member).isNotNull())
    at = seen.where(F.col(place).isNotNull()).select(member, place).distinct()
    hosts = at.groupBy(place).agg(F.min(member).alias("b"))
    roots = components(at.join(hosts, place).select(F.col(member).alias("a"), "b")).withColumnRenamed("node", member)
    groups = seen.select(member).distinct().join(roots, member, "left").select(member, F.coalesce("root", member).alias("group"))
    return groups.join(groups.groupBy("group").agg(F.count("*").alias("size")), "group").select(member, "group", "size")
