"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import materialize


def connected_components(edges: DataFrame,
                         write: Callable[[DataFrame, str], DataFrame] = materialize) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``
    (columns a, b: any orderable type, no nulls); edges from a node to itself don't count.

    Each round hangs the larger neighbours of every node on the smallest node
    near it, then does the same for the smaller ones, so chains halve and a
    round never makes more edges than it reads.  Minima combine before they
    are shuffled and the joins have one row per node on one side, so a node
    with very many edges can be split over tasks.  ``write`` saves each round
    where all executors can read it; a lost executor repeats one round at most.
    """
    links = write(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "components")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("near"))
        larger = (both.join(nearest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "near").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("near"))
        links = write(
            larger.join(lowest, "a").where("b != near").select(F.col("b").alias("a"), F.col("near").alias("b"))
            .union(lowest).distinct(), "components")
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
