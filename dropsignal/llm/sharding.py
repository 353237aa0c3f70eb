"""Assign documents to shards by descending a weighted hash tree.

The tree's levels are region, rack and shard. At each level every child draws a number
from the document id and its own name, scaled by its weight, and the smallest draw wins.
A child's draw depends on nothing else, so changing one weight moves only documents that
enter or leave that child. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropsignal.llm.tables import stored


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> list[Shard]:
    """``shards`` equal shards, ``per_rack`` to a rack and ``racks`` racks to a region."""
    return [Shard(i // (racks * per_rack), i // per_rack, i) for i in range(shards)]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` plus one shard in a region of its own.

    No weight of an existing subtree changes, so documents move only into the new shard.
    """
    return [*tree, Shard(max(x.region for x in tree) + 1, max(x.rack for x in tree) + 1, max(x.shard for x in tree) + 1, weight)]


def _draw(key: Column, level: str, node: int, weight: float) -> Column:
    """An exponential draw of rate ``weight``: the smallest of several picks each child
    in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(level), F.lit(node), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def _descend(key: Column, tree: list[Shard], levels: tuple[str, ...] = ("region", "rack", "shard")) -> Column:
    """The shard that ``key`` reaches in ``tree``."""
    level, *below = levels
    children: dict[int, list[Shard]] = {}
    for leaf in tree:
        children.setdefault(getattr(leaf, level), []).append(leaf)
    reached = {
        node: F.lit(node) if level == "shard" else _descend(key, leaves, tuple(below)) for node, leaves in children.items()
    }
    if len(reached) == 1:
        return next(iter(reached.values()))
    draws = [
        F.struct(_draw(key, level, node, sum(x.weight for x in leaves)).alias("draw"), F.lit(node).alias("node"))
        for node, leaves in children.items()
    ]
    winner = F.least(*draws)["node"]
    *first, last = reached.items()
    choice = F.when(winner == first[0][0], first[0][1])
    for node, shard in first[1:]:
        choice = choice.when(winner == node, shard)
    return choice.otherwise(last[1])


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number for ``key``. Shards of weight 0 get nothing; null keys all go to
    the same shard."""
    live = [x for x in tree if x.weight > 0]
    if not live:
        raise ValueError("no shard has a positive weight")
    return _descend(key, live)


# Slots are counted within this many parts of each shard, so no task sorts a whole shard.
SLOT_PARTS = 4096
# Equal rows are counted, and given their slots in runs of this many, which any task can take.
SLOT_RUN = 1000


def place(docs: DataFrame, tree: list[Shard], grown: list[Shard]) -> DataFrame:
    """One row per document: its shard, and its slot there, numbered from 0 without gaps.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum; a null
    text counts as empty. ``grown_shard`` is the document's shard in the tree ``grown``.
    Repeated rows get slots of their own in the same shard. Only ``doc_id`` and ``text``
    are read, so other columns may have any name.
    """
    text = F.coalesce(F.encode(F.col("text"), "UTF-8"), F.lit(b""))
    key = F.col("doc_id")
    checksum = F.crc32(text)
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            checksum.alias("text_crc32"),
            shard_of(key, tree).alias("shard"),
            shard_of(key, grown).alias("grown_shard"),
            F.pmod(F.xxhash64(F.lit("slot"), key, checksum), F.lit(SLOT_PARTS)).alias("part"),
        ),
        "sharding",
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "part")
        .agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    equal = rows.groupBy("shard", "part", "doc_id", "text_crc32", "size", "grown_shard").agg(F.count("*").alias("n"))
    within = (
        Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.col("start") + F.col("place")
    last = first + F.col("n") - 1
    return (
        equal.withColumn("place", F.coalesce(F.sum("n").over(within), F.lit(0)))
        # At most SLOT_PARTS rows for each shard.
        .join(F.broadcast(starts), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", "grown_shard", last.alias("last"),
                F.explode(F.sequence(first, last, F.lit(SLOT_RUN).cast("long"))).alias("run"))
        .repartition(tasks, "shard", "run")
        .withColumn("slot", F.explode(F.sequence("run", F.least("last", F.col("run") + SLOT_RUN - 1))))
        .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
    )
