"""Reliability and per-presentation tables against brute force in plain Python."""

import random

import pytest

SCHEMA = "id_student long, code_module string, code_presentation string, is_at_risk int, p double, predicted int"


def made_up_predictions(n=400, seed=7):
    """Scored rows made up for the test, with probabilities on bin edges, 0 and 1."""
    rng = random.Random(seed)
    edges = [0.0, 0.1, 0.5, 0.9, 1.0, 0.3, 0.7]
    rows = []
    for i in range(n):
        p = rng.choice(edges) if i % 5 == 0 else rng.random()
        y = 1 if rng.random() < p else 0
        module = rng.choice(["AAA", "BBB", "CCC"])
        pres = rng.choice(["2014B", "2014J"])
        rows.append((i, module, pres, y, p, int(p > 0.5)))
    # One presentation where nobody is at risk.
    rows += [(n + i, "DDD", "2014J", 0, 0.2, 0) for i in range(3)]
    return rows


def test_compared_models_are_trained_side_by_side(spark, monkeypatch):
    from threading import Barrier
    from types import SimpleNamespace

    from dropsignal import jobs
    from dropsignal.plans import forest, sequence_model

    # Made-up predictions; each training goes on only once the other has begun.
    rows = spark.createDataFrame([(1, "AAA", "2014J", 1, 0.9, 1), (2, "AAA", "2014J", 0, 0.2, 0)], SCHEMA)
    both_begun = Barrier(2)

    def train(spark, data_dir):
        both_begun.wait(timeout=20)
        return SimpleNamespace(predictions=rows)

    monkeypatch.setattr(forest, "run_forest", train)
    monkeypatch.setattr(sequence_model, "run_sequence_model", train)
    monkeypatch.setattr(sequence_model, "predictions", lambda spark, run: run.predictions)
    got = {(r[0], r[1]): r[2] for r in jobs.model_comparison(spark, "made_up").collect()}
    assert got["both", "common_enrolments"] == 2 and got["forest", "accuracy"] == got["sequence", "accuracy"] == 1
