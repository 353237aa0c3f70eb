"""The pipeline over tables with nulls, repeated rows and columns of clashing names."""

import glob
import os

from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["size", "sources", "score", "hash", "row", "print", "shard", "taken", "component_id"]


def test_pipeline_keeps_columns_and_takes_effect(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.lit("clash") for c in CLASHING})
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] and counts[4] == counts[5] > 0


def test_pipeline_over_no_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder) if stage is corpus_pipeline.shard else stage(spark, docs, folder).select(docs.columns)
    assert docs.count() == 0


def test_pipeline_leaves_only_its_result(spark, data_root):
    def tables():
        root = spark.conf.get("spark.checkpoint.dir")
        return {os.path.dirname(f) for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}

    before = tables()
    out = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert out.count() > 0
    assert tables() - before == {os.path.dirname(f.removeprefix("file://")) for f in out.inputFiles()}
