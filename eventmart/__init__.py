"""eventmart: a clickstream warehouse built from Spark DataFrame operators.

Raw event lines are landed (bronze), typed and cleaned (silver) and turned into
dimensions, a type-2 product history and a fact table (gold), with data-quality
gates at every stage. Every operator is a ``DataFrame -> DataFrame`` function made
of Spark built-ins, so the same code runs in local mode and on a cluster.
"""

from eventmart.session import use_utc, shared_root

__all__ = ["use_utc", "shared_root"]
