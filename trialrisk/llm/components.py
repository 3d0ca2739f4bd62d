"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialrisk.llm.staging import staged


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with the least node among u and all its partners.

    The least nodes are stored first, so that the join reads two plain tables
    and adaptive execution can split a node with very many partners.
    """
    least = staged(pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")), "least")
    return pairs.join(least.withColumnRenamed("u", "_u"), F.col("u") == F.col("_u")).drop("_u")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type, in any direction and with
    repeats; rows with a null or with equal ends are ignored.  Returns
    (``node``, ``root``), the root itself included; no links give no rows.
    Each round replaces a node's links by links to its least partner, which
    halves long chains, until nothing changes.
    """
    a, b = links.columns
    pairs = staged(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = pairs.union(pairs.select("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = staged(large.distinct(), "large-star")
        small = _with_least(large)
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u != v")
        pairs = staged(small.distinct(), "small-star")
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
