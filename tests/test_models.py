"""Both models at a size where their quality shows, saved scoring, and exemplars."""

import pytest
from pyspark.sql import functions as F

from dropsignal.keys import ENROLMENT_KEY
from dropsignal.operators import evaluation
from dropsignal.plans import forest, scoring, sequence_model
from dropsignal.sources.tables import read_tables


@pytest.fixture(scope="module")
def forest_run(spark, data_root):
    return forest.run_forest(spark, f"{data_root}/sf0.1")


@pytest.fixture(scope="module")
def sequence_run(spark, data_root):
    # Fewer rows than the training cohort has, so the sample's bound takes effect.
    run = sequence_model.run_sequence_model(spark, f"{data_root}/sf0.1", max_rows=700)
    assert run.tensors.where("cohort = 'train'").count() > 700
    return run


def test_models_rank_enrolments(spark, forest_run, sequence_run):
    assert evaluation.roc_auc(forest_run.predictions).first().value >= 0.70
    assert evaluation.roc_auc(sequence_model.predictions(spark, sequence_run)).first().value >= 0.65


def test_saved_models_give_the_scores_of_their_runs(spark, data_root, forest_run, sequence_run):
    scores = scoring.score_enrolments(spark, read_tables(spark, f"{data_root}/sf0.1"), forest_run.run_dir, sequence_run.run_dir).cache()
    assert scores.where("p_forest between 0 and 1 and p_sequence between 0 and 1").count() == scores.count()
    assert scores.where("is_at_risk is null").count() > 0
    for column, tested in (("p_forest", forest_run.predictions), ("p_sequence", sequence_model.predictions(spark, sequence_run))):
        once = tested.groupBy(*ENROLMENT_KEY).agg(F.first("p").alias("p"), F.count("*").alias("n")).where("n = 1")
        single = scores.where("is_at_risk is not null").groupBy(*ENROLMENT_KEY).agg(F.first(column).alias("q"), F.count("*").alias("m")).where("m = 1")
        both = once.join(single, ENROLMENT_KEY)
        assert both.count() > 500
        assert both.agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0] < 1e-6


def test_an_exemplar_is_one_row(spark, forest_run):
    # The first true positive's key gets a second row with other features.
    first = evaluation.pick_exemplars(forest_run.scored).where("kind = 'true_positive'")
    mine = forest_run.scored.join(first.select(*ENROLMENT_KEY), ENROLMENT_KEY)
    other = forest_run.scored.where("is_at_risk = 1 and predicted = 1 and p < 0.9").limit(1).select("is_at_risk", "x", "p", "predicted")
    twice = forest_run.scored.unionByName(mine.select(*ENROLMENT_KEY).crossJoin(other)).cache()
    run = forest.ForestRun(**{**vars(forest_run), "scored": twice})
    chosen = {r.kind: r for r in forest.exemplar_rows(twice).collect()}
    explained = forest.local_explanation(run).groupBy("kind").agg(
        (F.sum("phi") + F.first("base_value")).alias("p"), F.count("*").alias("n")).collect()
    assert len(explained) == 2
    for r in explained:
        assert r.n == len(run.features) and r.p == pytest.approx(chosen[r.kind].p, abs=1e-6)
