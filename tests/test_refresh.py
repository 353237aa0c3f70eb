"""Incremental refresh with state compaction equals the full snapshot job."""

import os

import pytest

from pyspark.sql import functions as F

from dropsignal import jobs
from dropsignal.plans.refresh import SnapshotRefresher
from dropsignal.plans.snapshot import snapshot_features
from dropsignal.sources.tables import read_table


def test_refresh_with_compaction_matches_full_job(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    info = read_table(spark, data_dir, "student_info")
    assessments = read_table(spark, data_dir, "assessments")
    # Five arrival batches that together hold every row of both tables.
    vle = read_table(spark, data_dir, "student_vle").randomSplit([1.0] * 5, seed=3)
    subs = read_table(spark, data_dir, "student_assessment").randomSplit([1.0] * 5, seed=5)
    vle = [b.cache() for b in vle]
    subs = [b.cache() for b in subs]
    refresher = SnapshotRefresher(spark, os.path.join(scratch, "refresh"), info, assessments, compact_every=2)
    for i in range(5):
        assert refresher.merge(i, vle[i], subs[i])
    assert not refresher.merge(3, vle[3], subs[3])
    assert sorted(refresher._compactions()) == [1, 3]

    got = refresher.current_features()
    full = jobs.snapshot_features_frame(spark, data_dir)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0

    # The state as of an earlier batch still reads from the right compaction.
    def canonical(state):
        return state.withColumn("sites", F.array_sort("sites")).withColumn("days", F.array_sort("days"))

    before = canonical(refresher._state_upto(3))
    again = SnapshotRefresher(spark, os.path.join(scratch, "plain"), info, assessments, compact_every=100)
    for i in range(3):
        again.merge(i, vle[i], subs[i])
    plain = canonical(again.current_state())
    assert before.exceptAll(plain).count() == 0 and plain.exceptAll(before).count() == 0


def test_interrupted_merge_is_finished_by_a_retry(spark, data_root, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    data_dir = os.path.join(data_root, "sf0.001")
    info, assessments = read_table(spark, data_dir, "student_info"), read_table(spark, data_dir, "assessments")
    vle, subs = read_table(spark, data_dir, "student_vle"), read_table(spark, data_dir, "student_assessment")
    full = jobs.snapshot_features_frame(spark, data_dir)
    write = DataFrameWriter.parquet
    for allowed in range(5):
        refresher = SnapshotRefresher(spark, os.path.join(scratch, f"stop{allowed}"), info, assessments, compact_every=1)
        done = []

        def stopping(self, *args, done=done, allowed=allowed, **kwargs):
            if len(done) == allowed:
                raise OSError("stopped here by the test")
            write(self, *args, **kwargs)
            done.append(args)

        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(OSError):
            refresher.merge(0, vle, subs)
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        refresher.merge(0, vle, subs)
        got = refresher.current_features()
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_half_written_state_is_not_read(spark, data_root, scratch, monkeypatch):
    """A merge that stops while it writes leaves files that no later merge reads."""
    from pyspark.sql import DataFrameWriter

    data_dir = os.path.join(data_root, "sf0.001")
    info, assessments = read_table(spark, data_dir, "student_info"), read_table(spark, data_dir, "assessments")
    vle, subs = read_table(spark, data_dir, "student_vle"), read_table(spark, data_dir, "student_assessment")
    full = jobs.snapshot_features_frame(spark, data_dir)
    write = DataFrameWriter.parquet
    for number in range(5):
        refresher = SnapshotRefresher(spark, os.path.join(scratch, f"part{number}"), info, assessments, compact_every=1)
        done = []

        def stopping(self, path, *args, done=done, number=number, **kwargs):
            write(self, path, *args, **kwargs)
            done.append(path)
            if len(done) == number + 1:
                os.remove(f"{path}/_SUCCESS")
                raise OSError("stopped here by the test")

        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(OSError):
            refresher.merge(0, vle, subs)
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        refresher.merge(0, vle, subs)
        got = refresher.current_features()
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_each_batch_is_read_once(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    info, assessments = read_table(spark, data_dir, "student_info"), read_table(spark, data_dir, "assessments")
    vle, subs = read_table(spark, data_dir, "student_vle"), read_table(spark, data_dir, "student_assessment")
    # Made-up odd clicks: repeated ones, and some without a student, a site or a day.
    some = vle.limit(40)
    odd = [some, *(some.withColumn(c, F.lit(None).cast(vle.schema[c].dataType)) for c in ["id_student", "id_site", "date"])]
    for more in odd:
        vle = vle.unionByName(more)
    vle = vle.cache()
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    refresher = SnapshotRefresher(spark, os.path.join(scratch, "once"), info, assessments)
    for i in range(3):
        clicks = vle.where(F.pmod(F.hash("id_site", "date"), F.lit(3)) == i).mapInArrow(counted, vle.schema)
        refresher.merge(i, clicks, subs.where(F.pmod("id_student", F.lit(3)) == i))
    assert read.value == vle.count()
    got, full = refresher.current_features(), snapshot_features(info, vle, assessments, subs)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
