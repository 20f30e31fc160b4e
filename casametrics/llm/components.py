"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics.session import materialize


def _towards_smallest(edges: DataFrame, wanted: str) -> DataFrame:
    """Link the neighbours v of each vertex u (where ``wanted`` holds) to the smallest of u and them.

    The smallest neighbour comes from a combined aggregation and is joined back,
    so a vertex with very many neighbours is never gathered in one task.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("least"))
    lowest = lowest.select("u", F.least("u", "least").alias("least"))
    moved = edges.join(lowest, "u").where(wanted).select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(lowest.select("u", F.col("least").alias("v"))).where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """vertex and component (its smallest vertex) for every vertex of ``links`` (columns a and b).

    Direction, repeats and links from a vertex to itself don't matter, except that
    a vertex without any other link is left out. Links with a null end are ignored.
    Each round writes its links to the shared folder; the rounds grow with the
    logarithm of the longest chain. It ends when a round changes nothing.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        larger = _towards_smallest(both, "v > u")
        smaller = _towards_smallest(larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")), "true")
        edges = materialize(smaller)
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(roots.select("v", "v"))
