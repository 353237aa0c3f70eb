"""Who leaves next: the chance that a registered student withdraws within a month.

The at-risk label is known only when a course has ended. This forecast learns from
withdrawal days instead, so a course team can act on it while the course runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropsignal.keys import CATEGORY_COLUMNS, ENROLMENT_KEY, TRAIN_YEAR
from dropsignal.operators.aggregates import activity_features_by_day, assessment_features_by_day
from dropsignal.operators.encoding import fit_one_hot
from dropsignal.plans.forest import train_forest
from dropsignal.plans.prepare import NUMERIC_FEATURES, ForestFeatures
from dropsignal.plans.snapshot import assemble_snapshot, write_snapshot_features

FORECAST_DAYS = (0, 30, 60, 90, 120)
HORIZON = 30


def registered_on(student_registration: DataFrame, days: Sequence[int], horizon: int = HORIZON) -> DataFrame:
    """Each enrolment key on each of ``days`` on which it is registered, with ``leaves_soon``:
    1 if it unregisters within ``horizon`` days from then.

    An unknown registration day counts as before the course, and an unknown unregistration
    day as never. Repeated registrations count once.
    """
    joined, left, day = F.col("date_registration"), F.col("date_unregistration"), F.col("snapshot_day")
    return (
        student_registration.select(*ENROLMENT_KEY, joined, left, F.explode(F.array(*[F.lit(d) for d in days])).alias("snapshot_day"))
        .where((joined.isNull() | (joined <= day)) & (left.isNull() | (left >= day)))
        .groupBy(*ENROLMENT_KEY, "snapshot_day")
        .agg(F.max(F.coalesce(left < day + horizon, F.lit(False)).cast("int")).alias("leaves_soon"))
    )


def forecast_rows(tables: dict[str, DataFrame], days: Sequence[int] = FORECAST_DAYS) -> DataFrame:
    """Features and label, as ``is_at_risk``, of every enrolment row on each day it is registered.

    Nothing that happened on or after a day is among that day's features, nor is the final
    result. Rows without studied credits are left out; repeated enrolment rows stay repeated.
    """
    key = [*ENROLMENT_KEY, "snapshot_day"]
    registered = registered_on(tables["student_registration"], days).withColumnRenamed("leaves_soon", "is_at_risk")
    return assemble_snapshot(
        tables["student_info"].join(registered, ENROLMENT_KEY),
        activity_features_by_day(tables["student_vle"], days),
        assessment_features_by_day(tables["student_assessment"], tables["assessments"], days),
        key,
    )


def withdrawal_forecast(spark: SparkSession, tables: dict[str, DataFrame], run_dir: str, days: Sequence[int] = FORECAST_DAYS) -> DataFrame:
    """Probability of withdrawing soon for every enrolment outside the training cohort, on
    each of ``days`` on which it is registered.

    One forest learns from the training cohort's rows of all days, with the day as a
    feature. The model, its preparation and the forecasts are saved under ``run_dir``.
    """
    rows = write_snapshot_features(forecast_rows(tables, days), f"{run_dir}/features")
    split = F.when(F.col("code_presentation").contains(TRAIN_YEAR), "train").otherwise("test")
    levels = fit_one_hot(rows.where(split == "train"), CATEGORY_COLUMNS)
    feats = ForestFeatures(levels, ("snapshot_day", *NUMERIC_FEATURES))
    run = train_forest(spark, tables["student_info"], rows, run_dir=run_dir, split=split, feats=feats, keep=["snapshot_day"])
    return run.predictions.select(*ENROLMENT_KEY, "snapshot_day", F.col("is_at_risk").alias("leaves_soon"), "p")
