"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.session import ensure_rdd_checkpoint_dir


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """Each ``u`` of the pairs with ``least``, the smallest of itself and its partners ``v``."""
    return pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))


def component_labels(links: DataFrame) -> DataFrame:
    """(``node``, ``label``) for every node of ``links`` (``a``, ``b``): the smallest node it is connected to.

    Links with a null end, links of a node to itself and repeated links don't matter; a component's
    smallest node has no row of its own. Every pass hangs neighbours on smaller nodes, in turn the
    larger and the smaller ones, until only stars are left; the number of passes grows with the
    logarithm of the graph. Neighbourhoods are reduced to their minimum before they are shuffled, so
    no node's links meet in one task, and each pass is checkpointed.
    """
    ensure_rdd_checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.join(_least_neighbour(both), "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("least").alias("v")))
        larger = larger.where("u <> v").distinct()
        smaller = larger.join(_least_neighbour(larger), "u")
        edges = (smaller.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
                 .where("u <> v").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
        state = now
