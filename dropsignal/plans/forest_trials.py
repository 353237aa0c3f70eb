"""Forests trained several ways, to choose the settings and to see what a model leans on.

* ``forest_tuning`` chooses tree depth and leaf size by cross-validation over students.
* ``fairness_by_background`` compares the errors made for students of different
  backgrounds, by a forest that sees the background and by one that does not.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsignal.functions.columns import cohort
from dropsignal.keys import CATEGORY_COLUMNS
from dropsignal.operators.encoding import OneHotLevels, fit_one_hot
from dropsignal.operators.evaluation import roc_auc
from dropsignal.plans.forest import grow_forest, prepare_rows, score_test_rows, train_forest
from dropsignal.plans.monitoring import error_rates_by_level
from dropsignal.plans.prepare import ForestFeatures, fit_levels

FOLDS = 3


def forest_tuning(
    spark: SparkSession,
    student_info: DataFrame,
    snapshot: DataFrame,
    run_dir: str,
    depths: Sequence[int] = (4, 7, 10),
    leaf_rows: Sequence[int] = (1, 20),
) -> DataFrame:
    """Every pair of tree depth and smallest leaf with its cross-validated ROC area; the
    best pair also with the ROC area of its forest on the test cohort.

    All rows of a student share a fold, so no forest is judged on a student it has seen.
    Levels, scaling and class weights of a fold's forests come from the other folds. Folds
    with one label have no area and do not count. Ties go to the smaller forest: less
    depth, then larger leaves. The held-out predictions are saved by setting and fold, and
    the chosen model with its preparation, under ``run_dir``.
    """
    training = snapshot.where(cohort() == "train").withColumn("fold", F.pmod(F.xxhash64("id_student"), F.lit(FOLDS)).cast("int"))
    settings = [(depth, rows) for depth in depths for rows in leaf_rows]

    def areas_of_fold(fold: int) -> list[float | None]:
        levels = fit_one_hot(training.where(F.col("fold") != fold), CATEGORY_COLUMNS)
        side = F.when(F.col("fold") == fold, "test").otherwise("train")
        rows = prepare_rows(spark, training, ForestFeatures(levels), f"{run_dir}/fold-{fold}", side)
        areas = []
        for depth, smallest in settings:
            path = f"{run_dir}/held_out/max_depth={depth}/min_leaf_rows={smallest}/fold={fold}"
            model = grow_forest(rows, max_depth=depth, min_leaf_rows=smallest)
            score_test_rows(model, rows).drop("x").write.parquet(path)
            areas.append(roc_auc(spark.read.parquet(path)).first()["value"])
        return areas

    folds = [r["fold"] for r in training.select("fold").distinct().collect()]
    by_fold: list[list[float | None]] = []
    if len(folds) > 1:  # a single fold leaves no other rows to learn from
        # The folds are independent; one fold's short jobs fill the other's gaps.
        with ThreadPool(len(folds)) as pool:
            by_fold = pool.map(inheritable_thread_target(spark)(areas_of_fold), folds)

    scores = {}
    for i, setting in enumerate(settings):
        known = [areas[i] for areas in by_fold if areas[i] is not None]
        scores[setting] = sum(known) / len(known) if known else None
    chosen = max(settings, key=lambda s: (-1.0 if scores[s] is None else scores[s], -s[0], s[1]))
    run = train_forest(spark, student_info, snapshot, run_dir=f"{run_dir}/chosen", max_depth=chosen[0], min_leaf_rows=chosen[1])
    test_auc = roc_auc(run.predictions).first()["value"]
    return spark.createDataFrame(
        [(*s, scores[s], s == chosen, test_auc if s == chosen else None) for s in settings],
        "max_depth int, min_leaf_rows int, cv_auc double, chosen boolean, test_auc double",
    )


def fairness_by_background(spark: SparkSession, student_info: DataFrame, snapshot: DataFrame, run_dir: str) -> DataFrame:
    """Recall and false alarms per background attribute and level in the test cohort, for a
    forest with all features (``full``) and one without the background (``no_background``).

    Both models and their test predictions, with the students' background, are saved under
    ``run_dir``.
    """
    blind = OneHotLevels({column: [] for column in CATEGORY_COLUMNS})
    tables = []
    for name, levels in (("full", fit_levels(student_info)), ("no_background", blind)):
        run = train_forest(
            spark, student_info, snapshot, run_dir=f"{run_dir}/{name}", feats=ForestFeatures(levels), keep=CATEGORY_COLUMNS
        )
        tables.append(error_rates_by_level(run.predictions, CATEGORY_COLUMNS).select(F.lit(name).alias("model"), "*"))
    return tables[0].unionByName(tables[1])
