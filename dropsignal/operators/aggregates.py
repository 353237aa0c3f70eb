"""Per-enrolment and per-day aggregates of the click log and the submissions.

All are single hash aggregations keyed by the enrolment (and day): Spark combines
map-side first, so a hot enrolment or a hot site sends at most one partial row per
map task and day to its reducer. Filters on the day column reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsignal.keys import ENROLMENT_KEY, SNAPSHOT_DAY
from dropsignal.operators.cleaning import deadline_known_submissions, early_submissions


def activity_features(student_vle: DataFrame, day: int = SNAPSHOT_DAY) -> DataFrame:
    """Clicks, distinct sites and distinct active days before ``day`` per enrolment key.

    Negative (pre-course) days count; rows without a day do not. Keys unknown to the
    enrolment table are kept: the join to enrolments decides what survives.
    """
    early = student_vle.where(F.col("date") < day)
    return early.groupBy(*ENROLMENT_KEY).agg(
        F.coalesce(F.sum("sum_click"), F.lit(0)).cast("bigint").alias("total_clicks_early"),
        # Sets are bounded by a course's sites and days; two distinct counts would make
        # Spark send every click row twice.
        F.size(F.collect_set("id_site")).cast("bigint").alias("distinct_clicks_early"),
        F.size(F.collect_set("date")).cast("bigint").alias("days_active_early"),
    )


def activity_features_by_day(student_vle: DataFrame, days: Sequence[int]) -> DataFrame:
    """:func:`activity_features` as of each of ``days``, in column ``snapshot_day``, from one
    scan of the click log. Keys without a click before a day have zeros there."""

    def as_of(day: int) -> list[Column]:
        early = F.col("date") < day
        return [
            F.coalesce(F.sum(F.when(early, F.col("sum_click"))), F.lit(0)).cast("bigint").alias(f"clicks_{day}"),
            F.size(F.collect_set(F.when(early, F.col("id_site")))).cast("bigint").alias(f"sites_{day}"),
            F.size(F.collect_set(F.when(early, F.col("date")))).cast("bigint").alias(f"days_{day}"),
        ]

    per_key = student_vle.where(F.col("date") < max(days)).groupBy(*ENROLMENT_KEY).agg(*[c for day in days for c in as_of(day)])
    return per_key.select(*ENROLMENT_KEY, F.inline(F.array(*[
        F.struct(
            F.lit(day).alias("snapshot_day"),
            F.col(f"clicks_{day}").alias("total_clicks_early"),
            F.col(f"sites_{day}").alias("distinct_clicks_early"),
            F.col(f"days_{day}").alias("days_active_early"),
        )
        for day in days
    ])))


def approx_activity_features(student_vle: DataFrame, day: int = SNAPSHOT_DAY) -> DataFrame:
    """As :func:`activity_features`, with sketches for the distinct counts.

    A sketch stays small for a key with few sites and never exceeds a few kilobytes,
    where the exact sets grow with the number of sites. Clicks stay an exact sum.
    """
    early = student_vle.where(F.col("date") < day)

    def distinct(column: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, 12)), F.lit(0)).cast("bigint")

    return early.groupBy(*ENROLMENT_KEY).agg(
        F.coalesce(F.sum("sum_click"), F.lit(0)).cast("bigint").alias("total_clicks_early"),
        distinct("id_site").alias("distinct_clicks_early"),
        distinct("date").alias("days_active_early"),
    )


def assessment_features(student_assessment: DataFrame, assessments: DataFrame, day: int = SNAPSHOT_DAY) -> DataFrame:
    """Mean score and number of submissions handed in and due before ``day``.

    The count includes submissions whose score is not a number; the mean skips them.
    """
    early = early_submissions(student_assessment, assessments, day)
    return early.groupBy(*ENROLMENT_KEY).agg(
        F.avg("score_num").alias("avg_score_early"),
        F.count(F.lit(1)).cast("bigint").alias("num_assess_submitted_early"),
    )


def assessment_features_by_day(student_assessment: DataFrame, assessments: DataFrame, days: Sequence[int]) -> DataFrame:
    """:func:`assessment_features` as of each of ``days``, in column ``snapshot_day``."""
    known_from = F.greatest("deadline", "date_submitted")
    counting = F.filter(F.array(*[F.lit(day) for day in days]), lambda day: known_from < day)
    return (
        early_submissions(student_assessment, assessments, max(days))
        .select(*ENROLMENT_KEY, "score_num", F.explode(counting).alias("snapshot_day"))
        .groupBy(*ENROLMENT_KEY, "snapshot_day")
        .agg(F.avg("score_num").alias("avg_score_early"), F.count(F.lit(1)).cast("bigint").alias("num_assess_submitted_early"))
    )


def daily_clicks(student_vle: DataFrame, day: int = SNAPSHOT_DAY, first_day: int | None = None) -> DataFrame:
    """Clicks per enrolment key and course day, up to and including ``day``.

    ``first_day`` bounds the days from below when only the course window is wanted.
    """
    cond = F.col("date") <= day
    if first_day is not None:
        cond = cond & (F.col("date") >= first_day)
    return (
        student_vle.where(cond)
        .groupBy(*ENROLMENT_KEY, "date")
        .agg(F.coalesce(F.sum("sum_click"), F.lit(0)).cast("bigint").alias("daily_clicks"))
    )


def daily_scores(
    student_assessment: DataFrame, assessments: DataFrame, day: int = SNAPSHOT_DAY, first_day: int | None = None
) -> DataFrame:
    """Mean numeric score per enrolment and submission day, for assessments with known deadlines."""
    subs = deadline_known_submissions(student_assessment, assessments, day)
    if first_day is not None:
        subs = subs.where(F.col("date_submitted") >= first_day)
    return (
        subs.groupBy(*ENROLMENT_KEY, F.col("date_submitted").alias("date"))
        .agg(F.avg("score_num").alias("daily_score_avg"))
    )
