"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.common import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked id.

    Alternates two steps until nothing changes: every id hands the smallest id it knows to
    its larger neighbours, then to its smaller ones. Links of an id with many partners are
    never gathered; only their minimum is. Links with a null end or to itself are ignored.
    """
    links = links.where(F.col(a) != F.col(b))
    links = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = written(smaller.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == mark:
            break
        mark = state
    found = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return found.unionByName(roots)
