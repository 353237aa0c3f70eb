"""Daily panel and packed sequences: each enrolment's clicks and mean score for
every course day 0..D.

The wide panel repeats every static column once per day, so it is never shuffled.
Instead the sparse daily values are reduced to one small map per enrolment (at
most D + 1 entries), joined once to the enrolment rows, and only then expanded to
the dense day range with ``sequence``/``explode`` (a narrow, per-row generator):
no cross join, and the D + 1 blow-up happens after the last shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropsignal.functions.columns import zero_if_null
from dropsignal.keys import ENROLMENT_KEY, SNAPSHOT_DAY
from dropsignal.operators.aggregates import daily_clicks, daily_scores
from dropsignal.operators.cleaning import labelled_enrolments

STATIC_COLUMNS = [
    "num_of_prev_attempts",
    "studied_credits",
    "gender",
    "region",
    "highest_education",
    "imd_band",
    "age_band",
    "disability",
]

PANEL_COLUMNS = [
    *ENROLMENT_KEY,
    "date",
    "daily_clicks",
    "daily_score_avg",
    "is_at_risk",
    *STATIC_COLUMNS,
]


def channel_maps(
    student_vle: DataFrame, student_assessment: DataFrame, assessments: DataFrame, day: int = SNAPSHOT_DAY
) -> DataFrame:
    """Per enrolment key: ``click_map`` and ``score_map`` from course day to value.

    Only days 0..day are kept, so each map holds at most day + 1 entries however
    active the learner is. Both channels share one shuffle keyed by enrolment.
    """
    clicks = daily_clicks(student_vle, day, first_day=0).select(
        *ENROLMENT_KEY, "date", F.col("daily_clicks"), F.lit(None).cast("double").alias("daily_score_avg"), F.lit(True).alias("_is_click")
    )
    scores = daily_scores(student_assessment, assessments, day, first_day=0).select(
        *ENROLMENT_KEY, "date", F.lit(None).cast("bigint").alias("daily_clicks"), "daily_score_avg", F.lit(False).alias("_is_click")
    )
    both = clicks.unionByName(scores)
    return both.groupBy(*ENROLMENT_KEY).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("_is_click"), F.struct(F.col("date"), F.col("daily_clicks"))))
        ).alias("click_map"),
        F.map_from_entries(
            F.collect_list(
                F.when(~F.col("_is_click") & F.col("daily_score_avg").isNotNull(), F.struct(F.col("date"), F.col("daily_score_avg")))
            )
        ).alias("score_map"),
    )


def _day_value(map_col: str, day: F.Column, zero) -> F.Column:
    return F.coalesce(F.try_element_at(F.col(map_col), day), F.lit(zero))


def _dense(map_col: str, day: int, zero, dtype: str) -> F.Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(day)),
        lambda d: F.coalesce(F.try_element_at(F.col(map_col), d), F.lit(zero)).cast(dtype),
    )


def day_range(day: int = SNAPSHOT_DAY) -> F.Column:
    """Course days 0..day inclusive, one per exploded row."""
    return F.explode(F.sequence(F.lit(0), F.lit(day))).alias("date")


def entity_day_grid(student_info: DataFrame, day: int = SNAPSHOT_DAY) -> DataFrame:
    """Every distinct labelled enrolment key with every course day 0..day."""
    keys = labelled_enrolments(student_info).select(*ENROLMENT_KEY).distinct()
    return keys.select(*ENROLMENT_KEY, day_range(day))


def join_daily_channels(
    student_info: DataFrame,
    student_vle: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    day: int = SNAPSHOT_DAY,
) -> DataFrame:
    """The enrolment-by-day grid with both channels, empty days filled with zero."""
    keys = labelled_enrolments(student_info).select(*ENROLMENT_KEY).distinct()
    maps = channel_maps(student_vle, student_assessment, assessments, day)
    return (
        keys.join(maps, ENROLMENT_KEY, "left")
        .select(*ENROLMENT_KEY, "click_map", "score_map", day_range(day))
        .select(
            *ENROLMENT_KEY,
            F.col("date").cast("int").alias("date"),
            _day_value("click_map", F.col("date"), 0).cast("bigint").alias("daily_clicks"),
            _day_value("score_map", F.col("date"), 0.0).cast("double").alias("daily_score_avg"),
        )
    )


def daily_panel(
    student_info: DataFrame,
    student_vle: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    day: int = SNAPSHOT_DAY,
) -> DataFrame:
    """Gap-filled daily rows for every labelled enrolment row and day 0..day.

    Repeated enrolment rows repeat their days; attempts are zero-filled, studied
    credits and categories are copied as stored.
    """
    labelled = labelled_enrolments(student_info)
    maps = channel_maps(student_vle, student_assessment, assessments, day)
    return (
        labelled.join(maps, ENROLMENT_KEY, "left")
        .select(*ENROLMENT_KEY, "is_at_risk", *STATIC_COLUMNS, "click_map", "score_map", day_range(day))
        .select(
            *ENROLMENT_KEY,
            F.col("date").cast("int").alias("date"),
            _day_value("click_map", F.col("date"), 0).cast("bigint").alias("daily_clicks"),
            _day_value("score_map", F.col("date"), 0.0).cast("double").alias("daily_score_avg"),
            F.col("is_at_risk"),
            zero_if_null("num_of_prev_attempts", "int").alias("num_of_prev_attempts"),
            *[c for c in STATIC_COLUMNS if c != "num_of_prev_attempts"],
        )
        .select(*PANEL_COLUMNS)
    )


def unique_labelled_rows(student_info: DataFrame) -> DataFrame:
    """The labelled row of each enrolment key that has exactly one labelled row.

    Keys with several labelled rows are rejected here (see ``enrolment_key_check``):
    packing them would mix two learners' records into one sequence.
    """
    labelled = labelled_enrolments(student_info)
    row = F.struct("is_at_risk", *STATIC_COLUMNS)
    return (
        labelled.groupBy(*ENROLMENT_KEY)
        .agg(F.count(F.lit(1)).alias("_rows"), F.first(row).alias("_row"))
        .where(F.col("_rows") == 1)
        .select(
            *ENROLMENT_KEY,
            F.col("_row.is_at_risk").alias("is_at_risk"),
            zero_if_null("_row.num_of_prev_attempts", "int").alias("num_of_prev_attempts"),
            *[F.col(f"_row.{c}").alias(c) for c in STATIC_COLUMNS if c != "num_of_prev_attempts"],
        )
    )


def first_per_entity(student_info: DataFrame) -> DataFrame:
    """One static row and label per enrolment, as the panel's day-0 row holds them."""
    return unique_labelled_rows(student_info).select(
        *ENROLMENT_KEY, "is_at_risk", *STATIC_COLUMNS
    )


def packed_sequences(
    student_info: DataFrame,
    student_vle: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    day: int = SNAPSHOT_DAY,
) -> DataFrame:
    """Unique labelled enrolments with dense channel arrays and their static row.

    Columns: key, ``clicks`` (bigint array), ``scores`` (double array), label and the
    static columns. Both arrays always have day + 1 elements, ordered by day.
    """
    maps = channel_maps(student_vle, student_assessment, assessments, day)
    return with_sequences(unique_labelled_rows(student_info), maps, day).select(
        *ENROLMENT_KEY, "clicks", "scores", "is_at_risk", *STATIC_COLUMNS
    )


def with_sequences(rows: DataFrame, maps: DataFrame, day: int) -> DataFrame:
    """``rows`` with the dense ``clicks`` and ``scores`` arrays of their enrolment key."""
    return rows.join(maps, ENROLMENT_KEY, "left").select(
        *[rows[c] if c not in ENROLMENT_KEY else F.col(c) for c in rows.columns],
        _dense("click_map", day, 0, "bigint").alias("clicks"),
        _dense("score_map", day, 0.0, "double").alias("scores"),
    )


def build_sequences(
    student_info: DataFrame,
    student_vle: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    day: int = SNAPSHOT_DAY,
) -> DataFrame:
    """One row per uniquely labelled enrolment: its ordered click and score sequences."""
    return packed_sequences(student_info, student_vle, student_assessment, assessments, day).select(
        *ENROLMENT_KEY, "clicks", "scores", "is_at_risk"
    )


def flatten_sequence(sequences: DataFrame) -> DataFrame:
    """Packed sequences back to one row per enrolment and day (position = day)."""
    return sequences.select(
        *ENROLMENT_KEY, F.posexplode(F.arrays_zip(F.col("clicks"), F.col("scores"))).alias("date", "v")
    ).select(
        *ENROLMENT_KEY,
        F.col("date").cast("int").alias("date"),
        F.col("v.clicks").cast("bigint").alias("daily_clicks"),
        F.col("v.scores").cast("double").alias("daily_score_avg"),
    )


def sequences_from_panel(panel: DataFrame) -> DataFrame:
    """Pack a daily panel by sorting each enrolment's rows by day (the direct route).

    Used to check :func:`build_sequences`; it shuffles the whole panel, which the
    map route avoids.
    """
    packed = panel.groupBy(*ENROLMENT_KEY).agg(
        F.array_sort(F.collect_list(F.struct("date", "daily_clicks", "daily_score_avg"))).alias("days"),
        F.first("is_at_risk").alias("is_at_risk"),
    )
    return packed.select(
        *ENROLMENT_KEY,
        F.transform("days", lambda s: s["daily_clicks"]).alias("clicks"),
        F.transform("days", lambda s: s["daily_score_avg"]).alias("scores"),
        "is_at_risk",
    )
