"""Quality measures of a scored table ``(key..., label, p)``.

All measures are aggregations, so they run on any scored table of any size:
the confusion counts are one global aggregate; the exact ROC curve and area group
rows by distinct score and take running sums inside score ranges, adding the
totals of lower ranges from a small table. No step moves all scores into one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dropsignal.functions.columns import predicted_class
from dropsignal.keys import CLASS_NAMES, ENROLMENT_KEY

LABEL = "is_at_risk"
PROB = "p"
PROB_CLIP = 1e-7
AUC_THRESHOLDS = 200


def confusion_counts(scored: DataFrame, label: str = LABEL, p: str = PROB, threshold: float = 0.5) -> DataFrame:
    """One row: tp, fp, fn, tn and n at the threshold."""
    y = F.col(label)
    yhat = predicted_class(p, threshold)
    return scored.agg(
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 0) & (yhat == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )


def _ratio(num: Column, den: Column, zero_value: float | None = 0.0) -> Column:
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return F.coalesce(out, F.lit(zero_value)) if zero_value is not None else out


def accuracy_col() -> Column:
    return F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n").cast("double"))


def precision_col() -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_col() -> Column:
    return _ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def f1_col() -> Column:
    return _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def accuracy(scored: DataFrame, **kw) -> DataFrame:
    """Share of rows whose predicted class equals the label; null without rows."""
    return confusion_counts(scored, **kw).select(accuracy_col().alias("value"))


def precision(scored: DataFrame, **kw) -> DataFrame:
    """TP / (TP + FP) for class 1; 0 when nothing is predicted 1."""
    return confusion_counts(scored, **kw).select(precision_col().alias("value"))


def recall(scored: DataFrame, **kw) -> DataFrame:
    """TP / (TP + FN) for class 1; 0 when no row has label 1."""
    return confusion_counts(scored, **kw).select(recall_col().alias("value"))


def f1_score(scored: DataFrame, **kw) -> DataFrame:
    """2TP / (2TP + FP + FN) for class 1 only; 0 on a zero denominator."""
    return confusion_counts(scored, **kw).select(f1_col().alias("value"))


def confusion_matrix(scored: DataFrame, label: str = LABEL, p: str = PROB, threshold: float = 0.5) -> DataFrame:
    """Always four rows (actual, predicted, rows), empty cells 0, classes named."""
    counts = confusion_counts(scored, label, p, threshold)
    names = {k: F.lit(v) for k, v in CLASS_NAMES.items()}
    cells = F.array(
        F.struct(names[0].alias("actual"), names[0].alias("predicted"), F.col("tn").alias("rows")),
        F.struct(names[0].alias("actual"), names[1].alias("predicted"), F.col("fp").alias("rows")),
        F.struct(names[1].alias("actual"), names[0].alias("predicted"), F.col("fn").alias("rows")),
        F.struct(names[1].alias("actual"), names[1].alias("predicted"), F.col("tp").alias("rows")),
    )
    return counts.select(F.inline(cells)).select("actual", "predicted", F.col("rows").cast("bigint"))


def score_counts(scored: DataFrame, label: str = LABEL, p: str = PROB) -> DataFrame:
    """One row per distinct score: positives and negatives holding it."""
    return scored.where(F.col(label).isNotNull() & F.col(p).isNotNull()).groupBy(F.col(p).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) == 0).cast("bigint").alias("neg"),
    )


def score_ranges(counts: DataFrame) -> int:
    """The usual number of score ranges: that of the shuffle partitions."""
    return int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_score_range(counts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Adds ``_range``: one of about ``ranges`` ranges of ``score`` with similar numbers of rows.

    The ranges are cut at quantiles, found once and then part of the plan, so every use of
    the result agrees on them.
    """
    ranges = ranges or score_ranges(counts)
    cuts = sorted(set(counts.approxQuantile("score", [i / ranges for i in range(1, ranges)], 0.25 / ranges)))
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    return Bucketizer(splits=splits, inputCol="score", outputCol="_range", handleInvalid="keep").transform(counts)


def cumulative_below(counts: DataFrame) -> DataFrame:
    """Adds ``pos_below``/``neg_below``: rows with a strictly lower score.

    Running sums are taken inside each score range (a window per range) and the totals of
    all lower ranges, a table of one row per range, are added on.
    """
    ranged = with_score_range(counts)
    inside = Window.partitionBy("_range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*",
        F.coalesce(F.sum("pos").over(inside), F.lit(0)).alias("_pos_in"),
        F.coalesce(F.sum("neg").over(inside), F.lit(0)).alias("_neg_in"),
    )
    totals = ranged.groupBy("_range").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    lower = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_p").over(lower), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_neg_off"),
    )
    return local.join(F.broadcast(offsets), "_range").select(
        "score",
        "pos",
        "neg",
        (F.col("_pos_in") + F.col("_pos_off")).cast("bigint").alias("pos_below"),
        (F.col("_neg_in") + F.col("_neg_off")).cast("bigint").alias("neg_below"),
    )


def area_of_ranks(ranks: DataFrame) -> DataFrame:
    """The exact ROC area of a table of :func:`cumulative_below`."""
    agg = ranks.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_hits"),
        F.sum("pos").alias("_P"),
        F.sum("neg").alias("_N"),
    )
    return agg.select(F.try_divide(F.col("_hits"), F.col("_P") * F.col("_N")).cast("double").alias("value"))


def roc_auc(scored: DataFrame, label: str = LABEL, p: str = PROB) -> DataFrame:
    """Exact ROC area: share of (positive, negative) pairs ordered right, ties half.

    Null when either class is absent.
    """
    return area_of_ranks(cumulative_below(score_counts(scored, label, p)))


def bucket_scores(scored: DataFrame, p: str = PROB, thresholds: int = AUC_THRESHOLDS) -> DataFrame:
    """Replaces ``p`` by its fixed-threshold bucket ``max(ceil(p * (T - 1)), 1)``."""
    b = F.greatest(F.ceil(F.col(p) * (thresholds - 1)), F.lit(1)).cast("double")
    return scored.withColumn(p, b)


def bucketed_auc(scored: DataFrame, label: str = LABEL, p: str = PROB) -> DataFrame:
    """ROC area over 200 fixed thresholds (equal buckets count one half)."""
    return roc_auc(bucket_scores(scored, p), label, p)


def roc_curve(scored: DataFrame, label: str = LABEL, p: str = PROB) -> DataFrame:
    """One point per distinct score as threshold (rates of rows scoring at least it),
    plus the origin with a null threshold. Null rates when a class is absent."""
    return curve_of_ranks(cumulative_below(score_counts(scored, label, p)))


def curve_of_ranks(ranks: DataFrame) -> DataFrame:
    """The ROC curve of a table of :func:`cumulative_below`."""
    totals = ranks.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    points = ranks.crossJoin(F.broadcast(totals)).select(
        F.col("score").cast("double").alias("threshold"),
        F.try_divide((F.col("_N") - F.col("neg_below")).cast("double"), F.col("_N").cast("double")).alias("fpr"),
        F.try_divide((F.col("_P") - F.col("pos_below")).cast("double"), F.col("_P").cast("double")).alias("tpr"),
    )
    origin = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("_N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return points.unionByName(origin)


def trapezoid_area(curve: DataFrame) -> DataFrame:
    """Area under ROC points, ordered by falling threshold (origin first)."""
    order = Window.orderBy(F.col("threshold").desc_nulls_first())
    prev = curve.select(
        "fpr", "tpr", F.lag("fpr").over(order).alias("_f0"), F.lag("tpr").over(order).alias("_t0")
    )
    return prev.agg(F.sum((F.col("fpr") - F.col("_f0")) * (F.col("tpr") + F.col("_t0")) / 2).alias("value"))


def log_loss(scored: DataFrame, label: str = LABEL, p: str = PROB) -> DataFrame:
    """Binary cross-entropy: 'plain' mean and 'balanced' with weights n / (2 n_y).

    Probabilities are clipped to [1e-7, 1 - 1e-7].
    """
    q = F.least(F.greatest(F.col(p), F.lit(PROB_CLIP)), F.lit(1 - PROB_CLIP))
    y = F.col(label).cast("double")
    loss = -(y * F.log(q) + (1 - y) * F.log(1 - q))
    per_class = scored.groupBy(F.col(label).alias("_y")).agg(F.sum(loss).alias("_loss"), F.count(F.lit(1)).alias("_n"))
    overall = per_class.agg(
        F.sum("_loss").alias("_sum"),
        F.sum("_n").alias("_rows"),
        # sum over classes of (n / (2 n_y)) * loss_sum_y, divided by n, is the sum of
        # loss_sum_y / (2 n_y).
        F.sum(F.col("_loss") / (F.lit(2.0) * F.col("_n"))).alias("_balanced"),
    )
    return overall.select(
        F.inline(
            F.array(
                F.struct(F.lit("plain").alias("weighting"), F.try_divide(F.col("_sum"), F.col("_rows")).alias("value")),
                F.struct(F.lit("balanced").alias("weighting"), F.col("_balanced").cast("double").alias("value")),
            )
        )
    )


def binary_metrics_report(scored: DataFrame, label: str = LABEL, p: str = PROB) -> DataFrame:
    """All scalar measures in one (metric, value) table, plus row and positive counts."""
    counts = confusion_counts(scored, label, p).select(
        accuracy_col().alias("accuracy"),
        precision_col().alias("precision"),
        recall_col().alias("recall"),
        f1_col().alias("f1"),
        F.col("n").cast("double").alias("rows"),
        (F.col("tp") + F.col("fn")).cast("double").alias("positives"),
    )
    auc = roc_auc(scored, label, p).select(F.col("value").alias("roc_auc"))
    bauc = bucketed_auc(scored, label, p).select(F.col("value").alias("bucketed_auc"))
    ll = log_loss(scored, label, p).where(F.col("weighting") == "plain").select(F.col("value").alias("log_loss"))
    one = counts.crossJoin(auc).crossJoin(bauc).crossJoin(ll)
    metrics = ["accuracy", "precision", "recall", "f1", "roc_auc", "bucketed_auc", "log_loss", "rows", "positives"]
    return one.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    )


def metric_table(scored: DataFrame, label: str = LABEL, p: str = PROB, ranks: DataFrame | None = None) -> DataFrame:
    """The five headline metrics (accuracy, precision, recall, f1, roc_auc).

    ``ranks`` is the scores' table of :func:`cumulative_below`, if there is one already."""
    counts = confusion_counts(scored, label, p).select(
        accuracy_col().alias("accuracy"), precision_col().alias("precision"), recall_col().alias("recall"), f1_col().alias("f1")
    )
    area = roc_auc(scored, label, p) if ranks is None else area_of_ranks(ranks)
    auc = area.select(F.col("value").alias("roc_auc"))
    metrics = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    return counts.crossJoin(auc).select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    )


def pick_exemplars(scored: DataFrame, label: str = LABEL, p: str = PROB) -> DataFrame:
    """First (smallest key) true positive and true negative; the first row overall
    with ``is_fallback`` when none qualifies. One global aggregate of minima."""
    key = F.struct(*ENROLMENT_KEY)
    y = F.col(label)
    yhat = predicted_class(p)
    agg = scored.agg(
        F.min(F.when((y == 1) & (yhat == 1), key)).alias("tp"),
        F.min(F.when((y == 0) & (yhat == 0), key)).alias("tn"),
        F.min(key).alias("first"),
    )
    rows = F.array(
        F.struct(F.lit("true_positive").alias("kind"), F.coalesce("tp", "first").alias("k"), F.col("tp").isNull().alias("is_fallback")),
        F.struct(F.lit("true_negative").alias("kind"), F.coalesce("tn", "first").alias("k"), F.col("tn").isNull().alias("is_fallback")),
    )
    return agg.select(F.inline(rows)).where(F.col("k").isNotNull()).select(
        "kind", *[F.col(f"k.{c}").alias(c) for c in ENROLMENT_KEY], "is_fallback"
    )
