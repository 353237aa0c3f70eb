"""Laws of the sequence builder, samples and the forest flow over the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from dropsignal import jobs
from dropsignal.functions.columns import cohort
from dropsignal.keys import ENROLMENT_KEY
from dropsignal.plans import forest, panel, prepare
from dropsignal.sources.tables import read_tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_map_route_sequences_equal_panel_route(spark, odd):
    t = read_tables(spark, odd)
    args = (t["student_info"], t["student_vle"], t["student_assessment"], t["assessments"])
    built = panel.build_sequences(*args)
    unique = panel.unique_labelled_rows(t["student_info"]).select(*ENROLMENT_KEY)
    direct = panel.sequences_from_panel(panel.daily_panel(*args).join(unique, ENROLMENT_KEY))
    assert built.count() == direct.count()
    assert built.exceptAll(direct).count() == 0 and direct.exceptAll(built).count() == 0
    sizes = built.select(F.size("clicks").alias("a"), F.size("scores").alias("b")).distinct().collect()
    assert [(r.a, r.b) for r in sizes] == [(91, 91)]


def test_panel_has_91_days_per_labelled_row(spark, odd):
    pan = jobs.daily_panel_frame(spark, odd)
    per = pan.groupBy(*ENROLMENT_KEY).agg(F.count("*").alias("n"), F.count_distinct("date").alias("d"))
    bad = per.where((F.col("n") % 91 != 0) | (F.col("d") != 91)).count()
    assert bad == 0


def test_background_sample_is_reproducible_and_distinct(spark, odd):
    a = jobs.background_sample(spark, odd)
    b = jobs.background_sample(spark, odd)
    rows = a.collect()
    assert len(rows) == min(100, jobs.sequence_cohorts_frame(spark, odd).where("cohort = 'train'").count())
    assert len(set(rows)) == len(rows)
    assert sorted(rows) == sorted(b.collect())


def test_sequence_flow_laws(spark, odd):
    from dropsignal.plans import sequence_model as sm

    run = sm.run_sequence_model(spark, odd, epochs=3)
    preds = sm.predictions(spark, run)
    n_test = run.tensors.where("cohort = 'test'").count()
    assert preds.count() == n_test == preds.select(*ENROLMENT_KEY).distinct().count()
    assert preds.where("p <= 0 or p >= 1").count() == 0
    hist = sm.training_history(spark, run).orderBy("epoch", "split").collect()
    assert [(r.epoch, r.split) for r in hist] == [(e, s) for e in (1, 2, 3) for s in ("train", "validation")]
    assert hist[-2].loss < hist[0].loss
    final_val = hist[-1]
    acc = preds.select(F.avg((F.col("predicted") == F.col("is_at_risk")).cast("double"))).collect()[0][0]
    assert final_val.accuracy == pytest.approx(acc)
    attr = sm.sequence_attributions(spark, run, explained=20, background=10)
    per = attr.groupBy(*ENROLMENT_KEY).agg(F.sum("phi").alias("s"), F.first("base_value").alias("b"))
    joined = per.join(preds, ENROLMENT_KEY)
    assert joined.count() == min(20, n_test)
    assert joined.select(F.max(F.abs(F.col("s") + F.col("b") - F.col("p")))).collect()[0][0] < 1e-4
    by_day = sm.importance_by_day(attr)
    assert by_day.count() == 182


def test_other_cohorts_can_be_chosen(spark):
    # Made-up enrolments; the last has no studied credits.
    rows = spark.createDataFrame([("2013J", 60), ("2014B", 60), ("2014J", 60), ("2014J", None)], "code_presentation string, studied_credits int")
    by_year = {(r.code_presentation, r.cohort) for r in prepare.sequence_cohorts(rows).collect()}
    assert by_year == {("2013J", "train"), ("2014B", "test"), ("2014J", "test")}
    by_term = prepare.sequence_cohorts(rows, cohort(train_year="2014B", test_year="2014J")).collect()
    assert sorted((r.code_presentation, r.cohort) for r in by_term) == [("2014B", "train"), ("2014J", "test")]


def test_code_with_both_years_is_in_both_cohorts(spark):
    from dropsignal.plans.prepare import cohort_split

    codes = ["2013J", "2014B", "2013J-2014B", "2015B"]
    rows = spark.createDataFrame([(i, "AAA", c, 1) for i, c in enumerate(codes)], "id_student long, code_module string, code_presentation string, is_at_risk int")
    got = sorted((r.id_student, r.cohort or "") for r in cohort_split(rows).collect())
    assert got == [(0, "train"), (1, "test"), (2, "test"), (2, "train"), (3, "")]
