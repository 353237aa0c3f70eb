"""Prepare a corpus for training: a chain of stages over the table ``documents``.

Each stage takes the documents that the one before kept, and is written as Parquet and
read again before the next begins, so a failed run repeats one stage at most. All but the
last return the columns of the documents as they came, whatever further columns there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsignal.llm import decontaminate, mixing, sharding, simhash, toxicity
from dropsignal.llm.jobs import MAX_BITS, SHARDS, SHINGLE_WORDS
from dropsignal.llm.tables import delete_table, read_table, stored, temporary_tables, written
from dropsignal.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half. Null and empty texts stay."""
    model = toxicity.train_beside_held_out(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows with a null id stay, since nothing names them. Rows that repeat the surviving id
    are the same document and stay with it.
    """
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark. Null and empty texts stay.

    Benchmark items of a few words drop no document: any text may use them by chance.
    """
    return decontaminate.without_matches(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the numbers that the mix takes: left out, once, or up to three times.

    The one document of each source that the mix would take in part is kept whole.
    Documents without words take no part in the mix and stay as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", mixing.word_count(F.col("text")).alias("size"),
                       F.array("source").alias("sources"))
    light = stored(rows.drop("row"), "mixing")
    sums = light.groupBy("sources").agg(F.sum("size").alias("words")).collect()
    quotas = mixing.weighted_quotas({x.sources[0]: int(x.words) for x in sums})
    plan = mixing.plan_mix(light, {s: int(t) for s, t in quotas.items()})
    copies = F.when(F.col("size") == 0, 1).otherwise(F.ceil(F.col("taken") / F.col("size"))).cast("int")
    return mixing.take(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every document that is left."""
    tree = sharding.even_tree(SHARDS)
    return sharding.place(docs, tree, sharding.with_new_shard(tree))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` and return the last one's result.

    What a stage needs only for itself is deleted once its result is written, and that result
    once the next stage's is.
    """
    docs, former = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline/{name.replace(' ', '-')}")
        with temporary_tables(spark):
            docs = written(stage(spark, docs, sf_dir), path)
        if former:
            delete_table(spark, former)
        former = path
    return docs
