"""Connected components of a link table, as Spark jobs that never gather the links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workspace import saved


def _towards_least(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the least node around it instead."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return (
        both.where("low > high").join(least, "high")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are all linked to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(least, "high")
    return (
        joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(least.select("high", F.col("least").alias("low")))
        .distinct()
    )


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its least reachable node.

    Alternates the two star operations of Kiveris et al. (2014) until the links no longer change; then each node
    is linked to the least one alone. Links to itself and links with a null end are ignored.
    """
    ends = [F.col(left), F.col(right)]
    links = saved(
        links.where(ends[0] != ends[1]).select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low")).distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, links = state, saved(_smaller_to_least(_towards_least(links)))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
