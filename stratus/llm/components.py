"""Connected components of a link table, found with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has a link.

    ``component`` is the smallest node reachable.  Links whose end is NULL
    and links from a node to itself are ignored.

    Each round turns every node's links towards the smallest node it knows,
    first from its larger neighbours (the large star), then from its smaller
    ones (the small star), until all nodes point straight at the smallest
    node of their component.  The number of rounds grows with the logarithm
    of the component's size.  Each node's minimum is written before it is
    joined back, so that adaptive execution can split the rows of a hub.
    """
    stars = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct(), "links")
    mark = _fingerprint(stars)
    while mark[0]:
        both = stars.unionByName(
            stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        turned = _towards_smallest(both).where("component > node").select(
            F.col("component").alias("node"), F.least("node", "smallest").alias("component"))
        large = stored(turned.distinct(), "large-star")
        turned = _towards_smallest(large)
        stars = stored(
            turned.where("component > smallest")
            .select(F.col("component").alias("node"), F.col("smallest").alias("component"))
            .unionByName(turned.select("node", F.col("smallest").alias("component")))
            .distinct(), "small-star")
        before, mark = mark, _fingerprint(stars)
        if mark == before:
            break
    return stars


def _towards_smallest(links: DataFrame) -> DataFrame:
    smallest = stored(links.groupBy("node").agg(F.min("component").alias("smallest")), "smallest")
    return links.join(smallest, "node")


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free digest: equal for equal link sets."""
    digest = F.xxhash64("node", "component")
    row = links.agg(F.count("*"), F.sum(F.shiftrightunsigned(digest, 20)), F.bit_xor(digest)).first()
    return tuple(row)
