"""The snapshot flow: a class-balanced random forest on standardised one-hot
snapshot features, trained on the earlier cohort and scored on the later one,
with its evaluation tables and Shapley explanations.

Training is MLlib's distributed random forest (histogram aggregation per tree
level); scoring is a narrow map. Explanations read the saved model's node table,
turn it into per-leaf path records on the driver (bounded by trees x 2^(depth+1)
nodes, independent of the data size), broadcast them, and compute exact
path-dependent Shapley values for blocks of test rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from dropsignal.functions.columns import cohort, predicted_class
from dropsignal.keys import ENROLMENT_KEY, SNAPSHOT_DAY
from dropsignal.operators import evaluation
from dropsignal.operators.encoding import OneHotLevels, ScalerStats, scale_array_column
from dropsignal.operators.treeshap import pad, trees_from_node_rows
from dropsignal.plans.prepare import ForestFeatures, class_weights, fit_levels, standard_scale
from dropsignal.plans.scoring import save_preparation
from dropsignal.plans.snapshot import snapshot_features
from dropsignal.sources.tables import read_tables
from dropsignal.workers import blocks, ship_package, spread
from dropsignal.workspace import ensure_checkpoint_dir, new_run_dir

NUM_TREES = 100
SEED = 42
# MLlib trees are depth-bounded; this bound also bounds the broadcast model size.
MAX_DEPTH = 10
MAX_BINS = 64
# Histogram budget per pass: more tree nodes are grown per pass over the data.
MAX_MEMORY_MB = 1024
# Rows that a task explains together: each tree's tables are built once for all of them.
EXPLAINED_AT_ONCE = 50_000


@dataclass
class ForestRun:
    """Everything one forest run produced; tables live under ``run_dir``."""

    run_dir: str
    features: list[str]
    levels: OneHotLevels
    stats: ScalerStats
    weights: dict[int, float]
    model: RandomForestClassificationModel
    model_path: str
    scaled: DataFrame  # both cohorts: key, cohort, is_at_risk, x (array<double>)
    scored: DataFrame  # test rows: key, is_at_risk, x, p, predicted

    @property
    def predictions(self) -> DataFrame:
        return self.scored.drop("x")

    @property
    def test_rows(self) -> DataFrame:
        return self.scaled.where(F.col("cohort") == "test")


@dataclass
class PreparedRows:
    """Rows ready for a forest, and what was fitted on the training rows to make them."""

    feats: ForestFeatures
    stats: ScalerStats
    weights: dict[int, float]
    scaled: DataFrame  # key, cohort, is_at_risk, kept columns, x (array<double>)


def prepare_rows(
    spark: SparkSession, snapshot: DataFrame, feats: ForestFeatures, run_dir: str, split: Column | None = None, keep: list[str] | None = None
) -> PreparedRows:
    """Fit scaler and class weights on the training rows, and write the standardised rows
    of both cohorts, with the columns ``keep``, under ``run_dir``."""
    side = cohort() if split is None else split
    train_wide = feats.wide(snapshot.where(side == "train"))
    stats = standard_scale(train_wide, feats.names)
    save_preparation(spark, f"{run_dir}/preparation", feats.levels, stats)
    weights = {int(r["is_at_risk"]): float(r["weight"]) for r in class_weights(train_wide).collect()}
    if not weights:
        raise ValueError("the training cohort has no labelled rows")

    # The scaled rows are written once and read back: the fit makes many passes and
    # a lost executor then recomputes from this table, not from the raw click log.
    keep = keep or []
    wide = feats.wide(snapshot.withColumn("cohort", side), ["cohort", *keep]).where(F.col("cohort").isNotNull())
    scaled_path = f"{run_dir}/scaled_rows"
    wide.select(*ENROLMENT_KEY, "cohort", "is_at_risk", *keep, scale_array_column("raw", stats).alias("x")).write.parquet(scaled_path)
    return PreparedRows(feats, stats, weights, spark.read.parquet(scaled_path))


def grow_forest(
    rows: PreparedRows, num_trees: int = NUM_TREES, seed: int = SEED, max_depth: int = MAX_DEPTH, min_leaf_rows: int = 1
) -> RandomForestClassificationModel:
    """A class-balanced forest of the training rows. If they hold one label only, that
    label is everyone's prediction."""
    weight = F.lit(0.0)
    for label, w in rows.weights.items():
        weight = F.when(F.col("is_at_risk") == label, F.lit(w)).otherwise(weight)
    # Naming both classes keeps the forest binary when only one of them occurs.
    classes = {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}}
    train = rows.scaled.where(F.col("cohort") == "train").select(
        F.col("is_at_risk").cast("double").alias("label", metadata=classes), array_to_vector("x").alias("features"), weight.alias("weight")
    )
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        numTrees=num_trees,
        seed=seed,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        maxBins=MAX_BINS,
        featureSubsetStrategy="sqrt",
        impurity="gini",
        bootstrap=True,
        maxMemoryInMB=MAX_MEMORY_MB,
        # Each row's current node is kept beside the data (checkpointed into the
        # shared checkpoint folder every ten passes) instead of sending the growing
        # trees to every task on every pass.
        cacheNodeIds=True,
        checkpointInterval=10,
    )
    return forest.fit(train)


def score_test_rows(model: RandomForestClassificationModel, rows: PreparedRows) -> DataFrame:
    """The test rows with their probability ``p`` of label 1 and predicted class."""
    test = rows.scaled.where(F.col("cohort") == "test").drop("cohort").withColumn("features", array_to_vector("x"))
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction").withColumn("predicted", predicted_class("p"))


def train_forest(
    spark: SparkSession,
    student_info: DataFrame,
    snapshot: DataFrame,
    run_dir: str | None = None,
    num_trees: int = NUM_TREES,
    seed: int = SEED,
    max_depth: int = MAX_DEPTH,
    split: Column | None = None,
    min_leaf_rows: int = 1,
    feats: ForestFeatures | None = None,
    keep: list[str] | None = None,
) -> ForestRun:
    """Fit levels, scaler and class weights on the training cohort, train the forest,
    save it, and score the test cohort. Returns the run with written tables.

    ``split`` says which rows are 'train' and which 'test'; rows where it is null are left
    out. By default it is the cohort of the presentation's year. ``feats`` replaces the
    usual features, and the columns ``keep`` stay beside the predictions.
    """
    ensure_checkpoint_dir(spark)
    run_dir = run_dir or new_run_dir(spark, "forest")
    rows = prepare_rows(spark, snapshot, feats or ForestFeatures(fit_levels(student_info)), run_dir, split, keep)
    model = grow_forest(rows, num_trees, seed, max_depth, min_leaf_rows)
    model_path = f"{run_dir}/model"
    model.write().save(model_path)
    pred_path = f"{run_dir}/test_predictions"
    score_test_rows(model, rows).write.parquet(pred_path)
    scored = spark.read.parquet(pred_path)
    return ForestRun(run_dir, rows.feats.names, rows.feats.levels, rows.stats, rows.weights, model, model_path, rows.scaled, scored)


def run_forest(spark: SparkSession, data_dir: str, day: int = SNAPSHOT_DAY, **kw) -> ForestRun:
    """Read the four inputs with explicit schemas, build and write the snapshot
    features as of ``day`` once, and train from the written table.

    Fitting the levels, the scaler, the class weights and the scaled rows each
    read the features; reading the written table keeps the click log to one scan.
    """
    ensure_checkpoint_dir(spark)
    t = read_tables(spark, data_dir)
    snap = snapshot_features(t["student_info"], t["student_vle"], t["assessments"], t["student_assessment"], day)
    run_dir = kw.pop("run_dir", None) or new_run_dir(spark, "forest")
    path = f"{run_dir}/snapshot_features"
    snap.write.parquet(path)
    return train_forest(spark, t["student_info"], spark.read.parquet(path), run_dir=run_dir, **kw)


def forest_report(run: ForestRun) -> DataFrame:
    """Five test metrics; also writes the confusion matrix and ROC curve tables."""
    spark = run.predictions.sparkSession
    forest_confusion_matrix(run).write.parquet(f"{run.run_dir}/confusion_matrix")
    # Curve and area both need the scores ranked: that is done once.
    evaluation.cumulative_below(evaluation.score_counts(run.predictions)).write.parquet(f"{run.run_dir}/score_ranks")
    ranks = spark.read.parquet(f"{run.run_dir}/score_ranks")
    _with_diagonal(evaluation.curve_of_ranks(ranks)).write.parquet(f"{run.run_dir}/roc_curve")
    path = f"{run.run_dir}/metrics"
    evaluation.metric_table(run.predictions, ranks=ranks).write.parquet(path)
    return spark.read.parquet(path)


def early_warning_curve(spark: SparkSession, data_dir: str, days: tuple[int, ...] = (0, 30, 60, 90, 120)) -> DataFrame:
    """Test quality of a forest trained on what is known by each of ``days``.

    One row per day with the five metrics and the rows of both cohorts. Each day is a run
    of its own, with its test predictions saved.
    """
    names = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    rows = []
    for day in days:
        run = run_forest(spark, data_dir, day)
        counts = {r["cohort"]: r["count"] for r in run.scaled.groupBy("cohort").count().collect()}
        metrics = {r["metric"]: r["value"] for r in evaluation.metric_table(run.predictions).collect()}
        rows.append((day, counts.get("train", 0), counts.get("test", 0), *[metrics[n] for n in names]))
    return spark.createDataFrame(rows, "snapshot_day int, train_rows long, test_rows long," + ",".join(f"{n} double" for n in names))


def term_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every term but the first: a forest trained on all earlier terms, tested on it.

    A term is a presentation code; terms follow one another in text order. One row per
    tested term with the rows of both sides, the share of at-risk test rows and five
    metrics. The ROC area is null if the test rows hold one label only. If the training
    rows do, no forest is grown and that label is everyone's probability. The test
    predictions of each term are saved under the run's folder.
    """
    ensure_checkpoint_dir(spark)
    t = read_tables(spark, data_dir)
    run_dir = new_run_dir(spark, "term_backtest")
    snapshot_features(t["student_info"], t["student_vle"], t["assessments"], t["student_assessment"], SNAPSHOT_DAY).write.parquet(
        f"{run_dir}/snapshot_features"
    )
    snap = spark.read.parquet(f"{run_dir}/snapshot_features")
    # One row per term and label: the number of terms does not grow with the enrolments.
    counts: dict[str, dict[int, int]] = {}
    for r in snap.groupBy("code_presentation", "is_at_risk").count().collect():
        counts.setdefault(r["code_presentation"], {})[int(r["is_at_risk"])] = r["count"]
    terms = sorted(counts)
    names = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    rows = []
    for i, term in enumerate(terms[1:], 1):
        earlier = {label for past in terms[:i] for label in counts[past]}
        side = F.when(F.col("code_presentation") < term, "train").when(F.col("code_presentation") == term, "test")
        if len(earlier) == 1:
            path = f"{run_dir}/term-{i}/test_predictions"
            snap.where(side == "test").select(*ENROLMENT_KEY, "is_at_risk", F.lit(float(*earlier)).alias("p")).withColumn(
                "predicted", predicted_class("p")
            ).write.parquet(path)
            predictions = spark.read.parquet(path)
        else:
            predictions = train_forest(spark, t["student_info"], snap, run_dir=f"{run_dir}/term-{i}", split=side).predictions
        metrics = {r["metric"]: r["value"] for r in evaluation.metric_table(predictions).collect()}
        tested = sum(counts[term].values())
        trained = sum(n for past in terms[:i] for n in counts[past].values())
        rows.append((term, trained, tested, counts[term].get(1, 0) / tested, *[metrics[n] for n in names]))
    return spark.createDataFrame(
        rows, "code_presentation string, train_rows long, test_rows long, at_risk_share double," + ",".join(f"{n} double" for n in names)
    )


def forest_confusion_matrix(run: ForestRun) -> DataFrame:
    return evaluation.confusion_matrix(run.predictions)


def forest_roc_curve(run: ForestRun) -> DataFrame:
    """ROC points of the test predictions plus the no-skill diagonal."""
    return _with_diagonal(evaluation.roc_curve(run.predictions))


def _with_diagonal(curve: DataFrame) -> DataFrame:
    diagonal = curve.sparkSession.createDataFrame(
        [("no_skill", None, 0.0, 0.0), ("no_skill", None, 1.0, 1.0)], "curve string, threshold double, fpr double, tpr double"
    )
    return curve.select(F.lit("forest").alias("curve"), "threshold", "fpr", "tpr").unionByName(diagonal)


def forest_summary(run: ForestRun) -> DataFrame:
    """One row per tree of the saved model: node and leaf counts, depth, model path."""
    nodes = run.predictions.sparkSession.read.parquet(f"{run.model_path}/data")
    return nodes.groupBy("treeID").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("nodeData.leftChild") < 0).alias("leaves"),
    ).select(
        F.col("treeID").alias("tree_id"),
        "nodes",
        "leaves",
        F.lit(run.model.getMaxDepth()).alias("max_depth"),
        F.lit(run.model_path).alias("model_path"),
    )


def forest_base_value(spark: SparkSession, model_path: str) -> DataFrame:
    """Mean over trees of the cover-weighted mean leaf class-1 share.

    Per tree, sum over leaves of (leaf class-1 weight) divided by the root's total
    weight; computed on the saved node table by Spark.
    """
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    cover = F.aggregate("impurityStats", F.lit(0.0), lambda a, v: a + v)
    leaves = nodes.where(F.col("leftChild") < 0).groupBy("treeID").agg(F.sum(F.col("impurityStats")[1]).alias("_pos"))
    roots = nodes.where(F.col("id") == 0).select("treeID", cover.alias("_cover"))
    return leaves.join(roots, "treeID").agg(F.avg(F.col("_pos") / F.col("_cover")).alias("base_value"))


_ATTR_SCHEMA = T.StructType(
    [
        T.StructField("id_student", T.LongType()),
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("x", T.ArrayType(T.DoubleType())),
        T.StructField("phi", T.ArrayType(T.DoubleType())),
        T.StructField("p_explained", T.DoubleType()),
    ]
)


def forest_attributions(spark: SparkSession, model_path: str, rows: DataFrame, features: list[str]) -> DataFrame:
    """Long-form (key, feature, value, phi) Shapley values of every row of ``rows``.

    ``rows`` holds the key and the scaled feature array ``x``. The leaf records of
    all trees are broadcast once; each task explains its rows with NumPy, many at a time.
    """
    ship_package(spark)
    node_rows = spark.read.parquet(f"{model_path}/data").collect()
    trees = trees_from_node_rows(node_rows)
    width = max(t.feature.shape[1] for t in trees)
    trees = [pad(t, width) for t in trees]
    shared = spark.sparkContext.broadcast(trees)
    n_features = len(features)

    def explain(batches):
        from dropsignal.operators.treeshap import forest_shap

        for frames in blocks(batches, EXPLAINED_AT_ONCE):
            x = np.concatenate([np.stack(pdf["x"].to_numpy()).astype(np.float64) for pdf in frames])
            phi, pred, _ = forest_shap(shared.value, x, n_features)
            start = 0
            for pdf in frames:
                mine = slice(start, start := start + len(pdf))
                yield pdf[ENROLMENT_KEY].assign(x=list(x[mine]), phi=list(phi[mine]), p_explained=pred[mine])

    explained = spread(rows.select(*ENROLMENT_KEY, "x"), *ENROLMENT_KEY).mapInPandas(explain, _ATTR_SCHEMA)
    names = F.array(*[F.lit(f) for f in features])
    return explained.select(
        *ENROLMENT_KEY, F.posexplode(F.arrays_zip(F.col("x"), F.col("phi"))).alias("i", "v")
    ).select(
        *ENROLMENT_KEY,
        F.element_at(names, F.col("i") + 1).alias("feature"),
        F.col("v.x").alias("value"),
        F.col("v.phi").alias("phi"),
    )


def global_importance(attributions: DataFrame, top: int = 20) -> DataFrame:
    """Features ranked by mean |phi| (ties by name), the first ``top`` kept."""
    per_feature = attributions.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    # One row per feature: the ranking window is over a feature-sized table.
    order = Window.orderBy(F.col("mean_abs_phi").desc(), F.col("feature").asc())
    return (
        per_feature.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "mean_abs_phi")
        .where(F.col("rank") <= top)
    )


def exemplar_rows(scored: DataFrame) -> DataFrame:
    """One scored row for each exemplar: ``kind``, key, ``x`` and ``p``.

    A key can have several rows; of those that show what the exemplar stands for, the one
    with the smallest probability is taken, whole.
    """
    exemplars = evaluation.pick_exemplars(scored)
    shown = F.when(F.col("kind") == "true_positive", 1).otherwise(0)
    misfit = (F.col("is_at_risk") != shown) | (F.col("predicted") != shown)
    return (
        scored.join(F.broadcast(exemplars), ENROLMENT_KEY)
        .groupBy("kind", *ENROLMENT_KEY)
        .agg(F.min(F.struct(misfit.alias("misfit"), "p", "x")).alias("row"))
        .select("kind", *ENROLMENT_KEY, "row.x", "row.p")
    )


def local_explanation(run: ForestRun) -> DataFrame:
    """Ranked attributions of the first true positive and first true negative.

    Only these two rows are explained, and apart: both can have the same key.
    """
    spark = run.scored.sparkSession
    rows = exemplar_rows(run.scored)
    explained = [
        forest_attributions(spark, run.model_path, rows.where(F.col("kind") == kind), run.features).withColumn("kind", F.lit(kind))
        for kind in ("true_positive", "true_negative")
    ]
    order = Window.partitionBy("kind").orderBy(F.abs("phi").desc(), F.col("feature").asc())
    return (
        explained[0].unionByName(explained[1])
        .crossJoin(F.broadcast(forest_base_value(spark, run.model_path)))
        .select("kind", *ENROLMENT_KEY, "feature", "value", "phi", "base_value", F.row_number().over(order).cast("int").alias("rank"))
    )


def explain_forest(run: ForestRun) -> DataFrame:
    """Attributions of every test row with the base value; writes the attribution,
    top-20 importance and exemplar tables under the run folder."""
    spark = run.predictions.sparkSession
    attributions = forest_attributions(spark, run.model_path, run.test_rows, run.features)
    attr_path = f"{run.run_dir}/attributions"
    attributions.write.parquet(attr_path)
    attributions = spark.read.parquet(attr_path)
    base = forest_base_value(spark, run.model_path)
    global_importance(attributions).write.parquet(f"{run.run_dir}/global_importance")
    local_explanation(run).write.parquet(f"{run.run_dir}/local_explanation")
    return attributions.crossJoin(F.broadcast(base))
