"""Score enrolments with models that an earlier run saved, without training.

Beside its model, each run saves how its inputs were prepared: category levels, feature
order and scaling. Scoring applies exactly these, so an enrolment gets the score that the
training run would have given it, whatever other rows are scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsignal.keys import CATEGORY_COLUMNS, ENROLMENT_KEY, SNAPSHOT_DAY, TRAIN_YEAR
from dropsignal.operators.aggregates import activity_features, assessment_features
from dropsignal.operators.cleaning import enrolments_with_label
from dropsignal.operators.encoding import OneHotLevels, ScalerStats, scale_array_column
from dropsignal.plans import panel, prepare
from dropsignal.plans.snapshot import assemble_snapshot
from dropsignal.workers import ship_package

_PREPARATION = (
    "levels map<string,array<string>>, features array<string>, mean array<double>, scale array<double>,"
    "channel_mean array<double>, channel_scale array<double>"
)


def save_preparation(
    spark: SparkSession, path: str, levels: OneHotLevels, stats: ScalerStats, channels: ScalerStats | None = None
) -> None:
    """Save category levels, feature order and scaling as a one-row table."""
    pair = (channels.mean, channels.scale) if channels else ([], [])
    spark.createDataFrame([(levels.levels, stats.features, stats.mean, stats.scale, *pair)], _PREPARATION).write.parquet(path)


def load_preparation(spark: SparkSession, path: str) -> tuple[OneHotLevels, ScalerStats, tuple[list[float], list[float]]]:
    """Levels, feature scaling and channel scaling; an error if they are incomplete."""
    row = spark.read.parquet(path).first()
    if row is None or not len(row.features) == len(row.mean) == len(row.scale):
        raise ValueError(f"{path} does not hold a complete preparation")
    # The order of the columns is part of the feature order; a map does not keep it.
    levels = OneHotLevels({c: list(row.levels[c]) for c in CATEGORY_COLUMNS})
    return levels, ScalerStats(row.features, row.mean, row.scale), (row.channel_mean, row.channel_scale)


def load_weights(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """The sequence model's weights by name; an error if one is missing."""
    from dropsignal.operators import gru

    weights = {r.name: np.array(r["values"]).reshape(r["shape"]) for r in spark.read.parquet(path).collect()}
    if missing := set(gru.PARAM_ORDER) - set(weights):
        raise ValueError(f"{path} lacks the weights {sorted(missing)}")
    return weights


def score_enrolments(
    spark: SparkSession, tables: dict[str, DataFrame], forest_dir: str, sequence_dir: str, day: int = SNAPSHOT_DAY
) -> DataFrame:
    """At-risk probabilities of every enrolment row outside the training cohort.

    ``forest_dir`` and ``sequence_dir`` are the folders of the runs that trained the
    models. Enrolments in progress are scored too, with a null label; rows without studied
    credits are not. Repeated rows are scored alike.
    """
    ship_package(spark)
    forest_levels, forest_stats, _ = load_preparation(spark, f"{forest_dir}/preparation")
    levels, static_stats, (mean, scale) = load_preparation(spark, f"{sequence_dir}/preparation")
    forest = RandomForestClassificationModel.load(f"{forest_dir}/model")
    weights = load_weights(spark, f"{sequence_dir}/weights")
    if forest.numFeatures != len(forest_stats.features):
        raise ValueError("the saved forest and its preparation do not belong together")

    clicks, submissions, assessments = tables["student_vle"], tables["student_assessment"], tables["assessments"]
    enrolments = enrolments_with_label(tables["student_info"]).where(~F.col("code_presentation").contains(TRAIN_YEAR))
    rows = assemble_snapshot(enrolments, activity_features(clicks, day), assessment_features(submissions, assessments, day))
    rows = panel.with_sequences(rows, panel.channel_maps(clicks, submissions, assessments, day), day)

    @F.pandas_udf("double")
    def sequence_probability(clicks: pd.Series, scores: pd.Series, static: pd.Series) -> pd.Series:
        from dropsignal.operators import gru

        if clicks.empty:
            return pd.Series(dtype=float)
        channels = np.stack([np.stack(clicks), np.stack(scores)], axis=2)
        return pd.Series(gru.predict(weights, channels, np.stack(static)))

    prepared = rows.select(
        *ENROLMENT_KEY,
        "is_at_risk",
        prepare.ForestFeatures(forest_levels).raw().alias("raw"),
        prepare.scale_array("clicks", mean[0], scale[0]).alias("clicks"),
        prepare.scale_array("scores", mean[1], scale[1]).alias("scores"),
        prepare.static_features(levels).alias("static_raw"),
    ).select(
        *ENROLMENT_KEY,
        "is_at_risk",
        array_to_vector(scale_array_column("raw", forest_stats)).alias("features"),
        sequence_probability("clicks", "scores", scale_array_column("static_raw", static_stats)).alias("p_sequence"),
    )
    return forest.transform(prepared).select(
        *ENROLMENT_KEY, "is_at_risk", vector_to_array("probability")[1].alias("p_forest"), "p_sequence"
    )
