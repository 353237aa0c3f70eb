"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsignal.llm.tables import stored


def _attach_smallest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """``edges`` with ``smallest``, the least ``other`` among the edges of ``node``.

    The minima are stored first: the join then reads two plain tables, and Spark can
    split the partition of a node that has a large share of all edges.
    """
    smallest = stored(edges.groupBy(node).agg(F.min(other).alias("smallest")), "components")
    return edges.join(smallest, node)


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (``node``, ``root``) for every node of ``edges`` (``a``, ``b``) that is
    not itself the smallest node of its component; ``root`` is that smallest node.

    Alternating star contraction: each round hangs the larger neighbours of a node on
    its smallest neighbour, then the smaller ones, until every component is a star.
    Self-loops and repeated edges are allowed; null ends are ignored.
    """
    links = stored(
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "components",
    )
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        mark = now
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(
            links.select(F.col("low").alias("u"), F.col("high").alias("v"))
        )
        large = stored(
            _attach_smallest(both, "u", "v")
            .where("v > u")
            .select(F.col("v").alias("high"), F.least("smallest", "u").alias("low"))
            .distinct(),
            "components",
        )
        small = _attach_smallest(large, "high", "low")
        links = stored(
            small.select("high", F.col("smallest").alias("low"))
            .unionAll(small.where("low != smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low")))
            .distinct(),
            "components",
        )
