"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give each linked node the smallest node it reaches: ``node``, ``component`` (longs).

    Alternates two contractions until every component is a star around its smallest node:
    first each node hands its larger neighbours to its smallest neighbour, then its smaller
    ones. Links are never collected; each step is two joins on aggregated minima, and its
    result is checkpointed, so a lost executor costs one step at most. Links with a null
    end and links of a node to itself are ignored; no links give no rows.
    """
    shared_dir(links.sparkSession)
    high, low = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = links.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    state = _signature(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")
        )
        edges = small.where("u != v").distinct().checkpoint()
        before, state = state, _signature(edges)
        if state == before:
            break
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres)


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free hashes of the links: equal only when no link changed."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.hash("v", "u"))).first()
    return tuple(row)
