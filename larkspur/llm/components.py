"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One star operation: each node hands its neighbours over to the smallest of them (itself
    included). ``larger`` moves the neighbours above the node, else those below it."""
    if larger:
        near = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    else:
        near = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    # Written out, so that the join below deals its rows anew and can split a node with many links.
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).checkpoint()
    moved = near.join(least, "u")
    if larger:
        return moved.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.filter("v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two long columns a and b; returns every node with the smallest node reachable
    from it, as columns node and root.

    Alternates large-star and small-star steps until every component is a star around its
    smallest node, which takes a number of rounds logarithmic in its size. Minima are aggregated
    before they are joined back, so a node with very many links is no bottleneck. An empty table
    gives an empty result; links from a node to itself and repeated links do no harm.
    """
    links = links.select("a", "b").distinct().checkpoint()
    state = None
    while True:
        links = _star(_star(links, larger=True), larger=False).filter("a != b").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
