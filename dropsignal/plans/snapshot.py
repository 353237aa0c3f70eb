"""Snapshot features: one labelled row per enrolment as of the snapshot day.

The plan is one lazy DataFrame: the click log and the submissions are each reduced
to one row per enrolment *before* they meet the enrolment table (aggregate, then
join), and both reduced sides leave their aggregation already hash-partitioned by
the enrolment key, so the two left joins only shuffle the enrolment table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsignal.functions.columns import zero_if_null
from dropsignal.keys import ENROLMENT_KEY, SNAPSHOT_DAY
from dropsignal.operators.aggregates import activity_features, assessment_features
from dropsignal.operators.cleaning import labelled_enrolments

SNAPSHOT_COLUMNS = [
    *ENROLMENT_KEY,
    "is_at_risk",
    "num_of_prev_attempts",
    "studied_credits",
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "disability",
    "total_clicks_early",
    "distinct_clicks_early",
    "days_active_early",
    "avg_score_early",
    "num_assess_submitted_early",
]


def assemble_snapshot(
    labelled: DataFrame, activity: DataFrame, assessment: DataFrame, key: Sequence[str] = tuple(ENROLMENT_KEY)
) -> DataFrame:
    """Join aggregates per ``key`` onto labelled enrolments and clean the result.

    Absent or null aggregates and null attempts become 0; rows without studied
    credits are dropped last, as categories never drop a row.
    """
    joined = labelled.join(activity, list(key), "left").join(assessment, list(key), "left")
    return joined.where(F.col("studied_credits").isNotNull()).select(
        *key,
        "is_at_risk",
        zero_if_null("num_of_prev_attempts", "int").alias("num_of_prev_attempts"),
        "studied_credits",
        "gender",
        "region",
        "highest_education",
        "imd_band",
        "age_band",
        "disability",
        zero_if_null("total_clicks_early", "bigint").alias("total_clicks_early"),
        zero_if_null("distinct_clicks_early", "bigint").alias("distinct_clicks_early"),
        zero_if_null("days_active_early", "bigint").alias("days_active_early"),
        F.coalesce(F.col("avg_score_early"), F.lit(0.0)).alias("avg_score_early"),
        zero_if_null("num_assess_submitted_early", "bigint").alias("num_assess_submitted_early"),
    )


def snapshot_features(
    student_info: DataFrame,
    student_vle: DataFrame,
    assessments: DataFrame,
    student_assessment: DataFrame,
    day: int = SNAPSHOT_DAY,
) -> DataFrame:
    """One feature row per labelled enrolment row: background, attempts, credits and
    early clicks and assessment results before ``day``."""
    labelled = labelled_enrolments(student_info)
    return assemble_snapshot(
        labelled,
        activity_features(student_vle, day),
        assessment_features(student_assessment, assessments, day),
    )


def write_snapshot_features(features: DataFrame, path: str) -> DataFrame:
    """Write the feature table to a new path and return it read back.

    Reading the written table back cuts the lineage, so later jobs (and a retried
    task after a lost executor) start from the table rather than the raw inputs.
    An existing path is never replaced.
    """
    features.write.mode("errorifexists").parquet(path)
    return features.sparkSession.read.parquet(path)
