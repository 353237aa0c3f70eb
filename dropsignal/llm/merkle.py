"""A manifest that proves which documents a dataset holds: a Merkle tree per source, and
one tree over their roots.

In every tree, each run of ``FAN`` consecutive nodes is hashed into one node of the level
above, until one is left. Window columns at fixed offsets supply a node's siblings. A window
spans exactly one run, so offsets before a node's first sibling or behind its last are empty,
and no task ever sorts a whole source. The first node of each run hashes the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsignal.llm.tables import stored

FAN = 16


def digest(*texts: Column) -> Column:
    """SHA-256 of the texts joined together, in lower-case hex."""
    return F.sha2(F.concat(*texts), 256)


def record_digest(*values: Column) -> Column:
    """Digest of a row: every value as its UTF-8 byte count, ``:`` and itself, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree``, from 0 in the given order.

    Rows are sorted in ranges, one a task, and every range then starts where the ranges
    before it end. A tree that holds most rows is thus spread over most ranges.
    """
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(
        nodes.repartitionByRange(tasks, "tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("at", F.monotonically_increasing_id()),  # the range in the upper bits, the row's place below
        "merkle",
    ).withColumn("range", F.shiftright("at", 33))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        ranged.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
        .select("tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    )
    return ranged.join(shifts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``run``, and the digests ``left`` and ``right`` of them there."""
    run = Window.partitionBy("tree", "run").orderBy("place")
    left = (F.lag("digest", k, "").over(run) for k in range(FAN - 1, 0, -1))
    right = (F.lead("digest", k, "").over(run) for k in range(1, FAN))
    return nodes.withColumn("run", F.floor(F.col("place") / FAN)).select(
        "*", F.concat(*left).alias("left"), F.concat(*right).alias("right"))


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees, leaves first, and the ``digest`` and ``height`` of each root."""
    levels, roots = [leaves], None
    while True:
        only = (F.col("place") == 0) & (F.col("right") == "")
        heads = stored(
            _with_siblings(levels[-1].select("tree", "place", "digest")).where(F.col("place") % FAN == 0)
            .select("tree", F.col("run").alias("place"), only.alias("only"),
                    F.when(only, F.col("digest")).otherwise(digest(F.col("digest"), F.col("right"))).alias("digest")),
            "merkle",
        )
        ended = heads.where("only").select("tree", "digest", F.lit(len(levels) - 1).alias("height"))
        roots = ended if roots is None else roots.union(ended)
        parents = heads.where("NOT only").drop("only")
        if parents.isEmpty():
            return levels, roots
        levels.append(parents)


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with ``subroot``, ``root`` and ``path``: the siblings at every level.

    ``roots`` has these columns for every tree's top node, besides ``tree`` and ``height``.
    """
    facts = ["subroot", "root", "path"]
    parents = None
    for height, nodes in reversed(list(enumerate(levels))):
        above = roots.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("run"), F.lit(True).alias("top"), *facts)
        if parents is not None:
            above = above.union(parents.select("tree", F.col("place").alias("run"), F.lit(False).alias("top"), *facts))
        step = F.array(F.struct("left", "right"))
        rows = (
            _with_siblings(nodes).join(above, ["tree", "run"])
            .withColumn("path", F.when(F.col("top"), F.col("path")).otherwise(F.concat(step, F.col("path"))))
            .drop("run", "top", "left", "right")
        )
        parents = stored(rows, "merkle") if height else rows
    return parents


def prove(rows: DataFrame, tree: Column, order: Column, leaf: Column, keep: Column) -> DataFrame:
    """A proof for every row: ``keep``, ``leaf``, ``subroot``, ``root`` and ``path``.

    ``tree`` (a string) says in whose tree a row stands and ``leaf`` is its digest there;
    leaves ascend by ``order``. The roots of all trees, the null tree first, then by name,
    are the leaves of the last tree. ``path`` holds the digests ``left`` and ``right`` of the
    node at every level up to ``root``. Rows equal in ``order`` are ordered by digest, and
    repeated rows are leaves of their own. No rows give no proofs.
    """
    name = F.coalesce(F.concat(F.lit("1"), tree), F.lit("0"))  # not null, and sorts as the tree does
    leaves = stored(
        rows.select(name.alias("tree"), order.alias("order"), leaf.alias("digest"), keep.alias("keep"),
                    F.monotonically_increasing_id().alias("copy")), "merkle")
    levels, subroots = _climb(stored(_numbered(leaves, "order", "digest", "copy").drop("order", "copy"), "merkle"))
    named = subroots.select(F.lit("").alias("tree"), F.struct("tree", "height").alias("of"), "digest")
    upper, top = _climb(stored(_numbered(named, "of"), "merkle"))
    none = F.array().cast("array<struct<left:string,right:string>>")
    whole = _descend(upper, top.select("tree", "height", F.lit("").alias("subroot"), F.col("digest").alias("root"), none.alias("path")))
    proven = _descend(levels, whole.select("of.tree", "of.height", F.col("digest").alias("subroot"), "root", "path"))
    return proven.select("keep", F.col("digest").alias("leaf"), "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from ``leaf`` and the siblings on its ``path``."""
    return F.aggregate(path, leaf, lambda node, at: digest(at["left"], node, at["right"]))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on ``path``, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""), 256)
