"""Ready-to-run corpus jobs, each ``(spark, folder) -> DataFrame``.

``folder`` holds one Parquet table per corpus table: ``documents``, ``pages``,
``benchmark`` and ``labels``.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsignal.llm import (
    alignment,
    decontaminate,
    merkle,
    mixing,
    private_data,
    quality,
    repeats,
    sharding,
    simhash,
    tokens,
    toxicity,
    warc,
)
from dropsignal.llm.tables import read_table, stored
from dropsignal.workspace import new_run_dir

SHINGLE_WORDS, MAX_BITS = 3, 3
SHARDS = 8


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, up to a fifth of its words edited."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, repeating, takes from each document."""
    rows = stored(
        read_table(spark, folder, "documents")
        .select("doc_id", mixing.word_count(F.col("text")).alias("size"), F.array("source").alias("sources")),
        "mixing",
    )
    totals = {x.sources[0]: int(x.words) for x in rows.groupBy("sources").agg(F.sum("size").alias("words")).collect()}
    targets = mixing.weighted_quotas(totals)
    plan = mixing.plan_mix(rows, {s: int(t) for s, t in targets.items()})
    sources = spark.createDataFrame([([s], totals[s], targets[s]) for s in totals],
                                    "sources array<string>, source_size long, target double")
    return mixing.take(rows, plan).join(F.broadcast(sources), "sources").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that saw no label of the held-out fold, and the
    places of the sentences that are toxic by themselves."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_beside_held_out(docs, read_table(spark, folder, "labels"))
    judged = docs.select("doc_id", toxicity.explained_toxicity(F.col("text"), model).alias("found"))
    return judged.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "found.score",
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("found.sentences").alias("toxic_sentences"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard once a ninth is added."""
    tree = sharding.even_tree(SHARDS)
    return sharding.place(read_table(spark, folder, "documents"), tree, sharding.with_new_shard(tree))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in seekable bundles and describe each record as read back."""
    path = new_run_dir(spark, "web-archive")
    warc.write_bundles(read_table(spark, folder, "pages"), path)
    return warc.read_bundles(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judged(read_table(spark, folder, "documents"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole."""
    return tokens.count_by_section(read_table(spark, folder, "documents"), tokens.read_vocabulary())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 100 bytes and more that occur earlier."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and a test of it against altered texts.

    One document in five, chosen by its id, is checked with its text in lower case: only
    those whose text changes by that must fail.
    """
    docs = read_table(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return merkle.record_digest(*map(F.col, ["doc_id", "source", "lang", "n_chars"]), text)

    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    keep = F.struct("doc_id", F.when(altered, leaf(lower)).alias("altered"))
    folded = merkle.fold(F.coalesce("keep.altered", "leaf"), F.col("path"))
    return (
        merkle.prove(docs, F.col("source"), F.col("doc_id"), leaf(F.col("text")), keep)
        .select("keep.doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer match in every document."""
    return alignment.align_documents(read_table(spark, folder, "documents"), alignment.read_tokenizers())


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind is well formed, and all places."""
    found = private_data.find_private_data(read_table(spark, folder, "documents"))
    by_form = F.filter("spans", lambda s: ~s["by_context"])

    def number(kind: str) -> Column:
        return F.size(F.filter(by_form, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, private_data.KINDS), F.sha2(private_data.span_list(by_form), 256).alias("base_sha256"),
                        private_data.span_list(F.col("spans")).alias("spans"))
