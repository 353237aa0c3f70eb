"""Labelling, type repair and row filters over the raw course tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsignal.functions.columns import at_risk_label, numeric_text, zero_if_null
from dropsignal.keys import ENROLMENT_KEY, SNAPSHOT_DAY


def derive_label(student_info: DataFrame) -> DataFrame:
    """Every enrolment row with its at-risk label (null when the result is not final)."""
    return student_info.select(*ENROLMENT_KEY, "final_result", at_risk_label().alias("is_at_risk"))


def enrolments_with_label(student_info: DataFrame) -> DataFrame:
    """Enrolment rows with ``is_at_risk`` in place of ``final_result``, null while open."""
    cols = [c for c in student_info.columns if c != "final_result"]
    return student_info.select(*cols, at_risk_label().alias("is_at_risk"))


def labelled_enrolments(student_info: DataFrame) -> DataFrame:
    """Enrolment rows with a final result, ``is_at_risk`` in place of ``final_result``.

    Repeated rows stay repeated; attempts keep their nulls here.
    """
    return enrolments_with_label(student_info).where(F.col("is_at_risk").isNotNull())


def drop_incomplete_rows(student_info: DataFrame) -> DataFrame:
    """Labelled rows with attempts zero-filled, dropping rows without studied credits.

    Categories are encoded before this step, so a null category never drops a row;
    only the pass-through numeric column can.
    """
    labelled = labelled_enrolments(student_info)
    return (
        labelled.withColumn("num_of_prev_attempts", zero_if_null("num_of_prev_attempts", "int"))
        .where(F.col("studied_credits").isNotNull())
        .select(
            *ENROLMENT_KEY,
            "gender",
            "region",
            "highest_education",
            "imd_band",
            "age_band",
            "num_of_prev_attempts",
            "studied_credits",
            "disability",
            "is_at_risk",
        )
    )


def join_assessment_info(student_assessment: DataFrame, assessments: DataFrame) -> DataFrame:
    """Each submission with its assessment's module, presentation and deadline text.

    The assessment list is one row per assessment of a presentation: it grows with the
    course catalogue, not with enrolments, so Spark may broadcast it (AQE decides from
    its measured size). Unknown or null ids keep the submission with null columns.
    """
    info = assessments.select("id_assessment", "code_module", "code_presentation", "date")
    return student_assessment.join(info, "id_assessment", "left").select(
        "id_assessment",
        "id_student",
        "date_submitted",
        "is_banked",
        "score",
        "code_module",
        "code_presentation",
        "date",
    )


def coerce_numeric(student_assessment: DataFrame, assessments: DataFrame) -> DataFrame:
    """Submissions with numeric score and deadline; junk text becomes null."""
    joined = join_assessment_info(student_assessment, assessments)
    return joined.select(
        "id_assessment",
        "id_student",
        "code_module",
        "code_presentation",
        "date_submitted",
        numeric_text("score").alias("score_num"),
        numeric_text("date").alias("deadline"),
    )


def early_submissions(student_assessment: DataFrame, assessments: DataFrame, day: int = SNAPSHOT_DAY) -> DataFrame:
    """Submissions handed in and due before ``day``; the snapshot features use these."""
    return coerce_numeric(student_assessment, assessments).where(
        F.col("deadline").isNotNull() & (F.col("deadline") < day) & (F.col("date_submitted") < day)
    )


def deadline_known_submissions(
    student_assessment: DataFrame, assessments: DataFrame, day: int = SNAPSHOT_DAY
) -> DataFrame:
    """Submissions handed in by ``day`` (inclusive) whose deadline is known, however late."""
    return coerce_numeric(student_assessment, assessments).where(
        F.col("deadline").isNotNull() & (F.col("date_submitted") <= day)
    )


def enrolment_key_check(student_info: DataFrame) -> DataFrame:
    """Enrolment keys held by more than one row, with how many distinct rows they have.

    One aggregation keyed by enrolment; whole-row distinctness treats nulls as equal
    because it compares a struct of all columns, which is never null itself.
    """
    whole_row = F.struct(*[F.col(c) for c in student_info.columns])
    return (
        student_info.groupBy(*ENROLMENT_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole_row).alias("distinct_rows"))
        .where(F.col("copies") > 1)
        .select(*ENROLMENT_KEY, "copies", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting"))
    )
