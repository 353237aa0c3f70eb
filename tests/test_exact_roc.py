"""The exact ROC area on many distinct scores equals a rank computation."""

import numpy as np
import pandas as pd
import pytest

from dropsignal.operators import evaluation


@pytest.mark.parametrize(("reuse", "partitions"), [("true", 8), ("false", 8), ("true", 2000)])
def test_roc_area_is_exact_on_many_scores(spark, scratch, reuse, partitions):
    n = 200_000
    random = np.random.default_rng(4)
    label = (random.random(n) < 0.3).astype(int)
    score = np.round(random.random(n) + 0.2 * label, 7)  # a few ties
    pd.DataFrame({"is_at_risk": label, "p": score}).to_parquet(f"{scratch}/scored.parquet")
    scored = spark.read.parquet(f"{scratch}/scored.parquet")
    ranks = pd.Series(score).rank().to_numpy()
    positives = label.sum()
    exact = (ranks[label == 1].sum() - positives * (positives + 1) / 2) / (positives * (n - positives))

    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.codegen.fallback", "false")  # code that does not compile fails
    try:
        for _ in range(2):
            assert evaluation.roc_auc(scored).first().value == pytest.approx(exact, abs=1e-9)
        curve = evaluation.roc_curve(scored).toPandas().sort_values("threshold", ascending=False, na_position="first")
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
        spark.conf.unset("spark.sql.codegen.fallback")
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(exact, abs=1e-9)


def test_sketched_counts_are_close_and_need_no_expansion(spark, data_root):
    from dropsignal.keys import ENROLMENT_KEY
    from dropsignal.operators import aggregates
    from dropsignal.sources.tables import read_table

    clicks = read_table(spark, f"{data_root}/sf0.01", "student_vle")
    exact = aggregates.activity_features(clicks)
    assert "Expand" not in exact._jdf.queryExecution().toString()
    both = exact.join(aggregates.approx_activity_features(clicks).toDF(*ENROLMENT_KEY, "clicks", "sites", "days"), ENROLMENT_KEY)
    rows = both.collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.total_clicks_early == r.clicks
        for right, near in ((r.distinct_clicks_early, r.sites), (r.days_active_early, r.days)):
            assert abs(right - near) <= max(1, 0.05 * right)
