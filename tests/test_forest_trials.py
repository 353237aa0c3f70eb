"""Forest tuning, errors per background, and the withdrawal forecast."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dropsignal import jobs
from dropsignal.keys import CATEGORY_COLUMNS, ENROLMENT_KEY
from dropsignal.operators import aggregates, evaluation
from dropsignal.plans import forest_trials, withdrawal
from dropsignal.plans.snapshot import snapshot_features
from dropsignal.sources.tables import read_table, read_tables

DAYS = (0, 30, 90)


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = os.path.join(data_root, "odd")
    return read_tables(spark, folder) | {"student_registration": read_table(spark, folder, "student_registration")}


@pytest.fixture(scope="module")
def small(spark, data_root):
    t = read_tables(spark, os.path.join(data_root, "sf0.01"))
    return t["student_info"], snapshot_features(t["student_info"], t["student_vle"], t["assessments"], t["student_assessment"]).cache()


def test_features_of_several_days_equal_those_of_each_day(odd):
    clicks = aggregates.activity_features_by_day(odd["student_vle"], DAYS)
    scores = aggregates.assessment_features_by_day(odd["student_assessment"], odd["assessments"], DAYS)
    for day in DAYS:
        for several, one in (
            (clicks.where("days_active_early > 0"), aggregates.activity_features(odd["student_vle"], day)),
            (scores, aggregates.assessment_features(odd["student_assessment"], odd["assessments"], day)),
        ):
            mine = several.where(F.col("snapshot_day") == day).drop("snapshot_day").withColumns(
                {c: F.round(c, 9) for c in several.columns if c == "avg_score_early"})
            one = one.withColumns({c: F.round(c, 9) for c in one.columns if c == "avg_score_early"})
            assert mine.count() == one.count()
            assert day < 90 or one.count() > 0
            assert mine.exceptAll(one).count() == 0


def test_who_is_registered_and_who_leaves_soon(spark):
    # Registrations made up for the test: (registered, unregistered), the last one twice.
    days = [(-20, None), (None, 30), (31, 59), (0, 29), (-5, 60), (-5, 60)]
    rows = [(min(i, 4), "AAA", "2014J", a, b) for i, (a, b) in enumerate(days)]
    table = spark.createDataFrame(rows, "id_student long, code_module string, code_presentation string, date_registration int, date_unregistration int")
    got = sorted((r.id_student, r.snapshot_day, r.leaves_soon) for r in withdrawal.registered_on(table, (0, 30, 60)).collect())
    assert got == [(0, 0, 0), (0, 30, 0), (0, 60, 0), (1, 0, 0), (1, 30, 1), (3, 0, 1), (4, 0, 0), (4, 30, 0), (4, 60, 1)]


def test_forecast_rows_do_not_depend_on_the_result_or_the_future(odd):
    rows = withdrawal.forecast_rows(odd, DAYS)
    later = odd | {
        "student_info": odd["student_info"].withColumn("final_result", F.lit(None).cast("string")),
        "student_vle": odd["student_vle"].where("date < 30"),
    }
    early = F.col("snapshot_day") <= 30
    changed = withdrawal.forecast_rows(later, DAYS)
    assert rows.where(early).count() == changed.where(early).count() > 0
    assert rows.where(early).exceptAll(changed.where(early)).count() == 0
    expected = odd["student_info"].where("studied_credits is not null").join(
        withdrawal.registered_on(odd["student_registration"], DAYS), ENROLMENT_KEY)
    assert rows.count() == expected.count()


def test_the_forecast_ranks_leavers(spark, data_root):
    forecast = jobs.withdrawal_forecast(spark, os.path.join(data_root, "sf0.1"))
    assert forecast.where("p < 0 or p > 1 or p is null or contains(code_presentation, '2013')").count() == 0
    assert forecast.agg(F.sum("leaves_soon")).first()[0] >= 100
    assert evaluation.roc_auc(forecast, "leaves_soon").first().value >= 0.70


def test_errors_by_background_add_up(spark, small, scratch):
    rows = forest_trials.fairness_by_background(spark, *small, scratch).collect()
    tested = small[1].where("contains(code_presentation, '2014')").count()
    sizes, caught, alarms = defaultdict(int), defaultdict(set), defaultdict(dict)
    for attribute in CATEGORY_COLUMNS:
        for model in ("full", "no_background"):
            mine = [r for r in rows if (r.model, r.attribute) == (model, attribute)]
            assert len({r.level for r in mine}) == len(mine)
            assert sum(r.rows for r in mine) == tested
            caught[model].add(round(sum((r.recall or 0) * r.at_risk_rows for r in mine)))
            alarms[attribute][model] = {(r.level, r.rows, r.at_risk_rows) for r in mine}
            sizes[model] += len(mine)
        assert alarms[attribute]["full"] == alarms[attribute]["no_background"]
    assert [len(found) for found in caught.values()] == [1, 1]
    for name in ("full", "no_background"):
        saved = spark.read.parquet(f"{scratch}/{name}/test_predictions")
        level = next(r for r in rows if r.model == name and r.attribute == "gender" and r.level == "M")
        flagged = saved.where("gender = 'M' and is_at_risk = 0").agg(F.avg("predicted")).first()[0]
        assert level.false_alarm_rate == pytest.approx(flagged)
    blind = spark.read.parquet(f"{scratch}/no_background/test_predictions")
    assert blind.select(F.max(F.size("x"))).first()[0] == 7


def test_tuning_judges_every_student_by_forests_that_never_saw_them(spark, small, scratch):
    rows = forest_trials.forest_tuning(spark, *small, scratch, depths=(2, 4), leaf_rows=(1, 20)).collect()
    assert [(r.max_depth, r.min_leaf_rows) for r in rows] == [(2, 1), (2, 20), (4, 1), (4, 20)]
    best = max(rows, key=lambda r: (r.cv_auc, -r.max_depth, r.min_leaf_rows))
    assert [r for r in rows if r.chosen] == [best]
    assert best.test_auc > 0.6 and all(r.test_auc is None for r in rows if not r.chosen)
    held_out = spark.read.parquet(f"{scratch}/held_out")
    training = small[1].where("contains(code_presentation, '2013')")
    assert held_out.count() == 4 * training.count()
    assert held_out.groupBy("id_student").agg(F.count_distinct("fold").alias("folds")).where("folds > 1").count() == 0
    areas = [evaluation.roc_auc(held_out.where(f"max_depth = 4 and min_leaf_rows = 20 and fold = {k}")).first().value for k in range(3)]
    assert rows[3].cv_auc == pytest.approx(sum(areas) / 3)


def test_tuning_without_a_second_fold_still_chooses(spark, small, scratch):
    info, snapshot = small
    one = snapshot.where("contains(code_presentation, '2013')").select("id_student").first().id_student
    few = snapshot.where((F.col("id_student") == one) | F.col("code_presentation").contains("2014"))
    rows = forest_trials.forest_tuning(spark, info, few, scratch, depths=(2, 4), leaf_rows=(1, 20)).collect()
    assert [(r.max_depth, r.min_leaf_rows) for r in rows if r.chosen] == [(2, 20)]
    assert all(r.cv_auc is None for r in rows)
