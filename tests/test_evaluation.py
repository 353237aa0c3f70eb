"""Quality measures against hand-worked values and brute force."""

import itertools
import math
import random

import pytest

from dropsignal.operators import evaluation as ev

# Eight scored rows with a tie at exactly 0.5 (made up for the test).
ROWS = [(1, 0.9), (0, 0.8), (1, 0.7), (1, 0.5), (0, 0.5), (1, 0.3), (0, 0.2), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    data = [(i, "M", "2014J", y, p) for i, (y, p) in enumerate(ROWS)]
    return spark.createDataFrame(data, "id_student long, code_module string, code_presentation string, is_at_risk int, p double")


def value(df):
    return df.collect()[0]["value"]


def test_hand_worked_metrics(scored):
    c = ev.confusion_counts(scored).collect()[0]
    assert (c.tp, c.fp, c.fn, c.tn) == (2, 1, 2, 3)
    assert value(ev.accuracy(scored)) == pytest.approx(0.625)
    assert value(ev.precision(scored)) == pytest.approx(2 / 3)
    assert value(ev.recall(scored)) == pytest.approx(0.5)
    assert value(ev.f1_score(scored)) == pytest.approx(0.571429, abs=1e-6)
    assert value(ev.roc_auc(scored)) == pytest.approx(0.71875)
    assert value(ev.bucketed_auc(scored)) == pytest.approx(0.71875)
    ll = {r.weighting: r.value for r in ev.log_loss(scored).collect()}
    assert ll["plain"] == pytest.approx(0.623781, abs=1e-6)


def test_confusion_matrix_always_four_cells(spark):
    only_pos = spark.createDataFrame([(1, "M", "P", 1, 0.9)], "id_student long, code_module string, code_presentation string, is_at_risk int, p double")
    rows = {(r.actual, r.predicted): r.rows for r in ev.confusion_matrix(only_pos).collect()}
    assert len(rows) == 4 and rows[("At-Risk", "At-Risk")] == 1 and sum(rows.values()) == 1
    assert value(ev.roc_auc(only_pos)) is None
    assert value(ev.precision(only_pos.where("p < 0"))) == 0.0
    assert value(ev.accuracy(only_pos.where("p < 0"))) is None


def brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    hits = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return hits / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_and_curve_match_brute_force(spark, seed):
    rng = random.Random(seed)
    # Coarse scores force many ties across the score ranges.
    rows = [(rng.randint(0, 1), rng.randint(0, 40) / 40) for _ in range(700)]
    df = spark.createDataFrame([(i, "M", "2014J", y, p) for i, (y, p) in enumerate(rows)],
                               "id_student long, code_module string, code_presentation string, is_at_risk int, p double")
    assert value(ev.roc_auc(df)) == pytest.approx(brute_auc(rows), abs=1e-12)
    curve = ev.roc_curve(df)
    P = sum(y for y, _ in rows)
    N = len(rows) - P
    for r in curve.where("threshold is not null").collect():
        assert r.fpr == pytest.approx(sum(1 for y, p in rows if y == 0 and p >= r.threshold) / N)
        assert r.tpr == pytest.approx(sum(1 for y, p in rows if y == 1 and p >= r.threshold) / P)
    assert value(ev.trapezoid_area(curve)) == pytest.approx(brute_auc(rows), abs=1e-9)
    buckets = [(y, max(math.ceil(p * 199), 1)) for y, p in rows]
    assert value(ev.bucketed_auc(df)) == pytest.approx(brute_auc(buckets), abs=1e-12)


def test_pick_exemplars_fallback(spark):
    df = spark.createDataFrame([(5, "A", "2014J", 1, 0.2), (3, "A", "2014J", 1, 0.4)],
                               "id_student long, code_module string, code_presentation string, is_at_risk int, p double")
    got = {r.kind: (r.id_student, r.is_fallback) for r in ev.pick_exemplars(df).collect()}
    assert got == {"true_positive": (3, True), "true_negative": (3, True)}
