"""Drift between cohorts and the backtest over terms."""

import numpy as np
import pytest

from dropsignal import jobs


def test_drift_of_an_indicator_is_the_difference_of_means(spark, data_root):
    rows = jobs.cohort_drift(spark, f"{data_root}/sf0.001").collect()
    assert len({x.feature for x in rows}) == len(rows) > 7
    for x in rows:
        assert 0 <= x.distance <= 1
    for x in rows[7:]:
        if "_" in x.feature and x.feature.startswith(("gender", "region", "disability")):
            assert x.distance == pytest.approx(abs(x.train_mean - x.test_mean), abs=1e-9)


def test_each_term_is_tested_on_all_terms_before_it(spark, data_root):
    rows = sorted(jobs.term_backtest(spark, f"{data_root}/sf0.01").collect())
    terms = sorted({x.code_presentation for x in jobs.snapshot_features_job(spark, f"{data_root}/sf0.01").select("code_presentation").distinct().collect()})
    assert [x.code_presentation for x in rows] == terms[1:]
    for before, x in zip(rows, rows[1:], strict=False):
        assert x.train_rows == before.train_rows + before.test_rows
    for x in rows:
        assert x.test_rows > 0 and all(0 <= v <= 1 for v in x[3:] if v is not None)
        if min(x.train_rows, x.test_rows) >= 500:
            assert x.roc_auc >= 0.7
