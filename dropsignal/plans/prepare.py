"""Preparing model inputs: cohorts, label balance, shapes, encoded and scaled
features, class weights, scaled sequences and the explained/background samples.

Everything is keyed by the enrolment columns carried on each row; nothing depends
on row position. Fitted state (levels, means, scales, weights) is fitted on the
training cohort only, so test rows never influence it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsignal.functions.columns import cohort
from dropsignal.keys import CATEGORY_COLUMNS, CHANNELS, EARLY_AGGREGATES, ENROLMENT_KEY, TEST_YEAR, TRAIN_YEAR
from dropsignal.operators.cleaning import labelled_enrolments
from dropsignal.operators.encoding import (
    OneHotLevels,
    ScalerStats,
    balanced_weights,
    fit_one_hot,
    fit_array_scaler,
    one_hot_long,
    scale_array_column,
)

NUMERIC_FEATURES = ["num_of_prev_attempts", "studied_credits", *EARLY_AGGREGATES]


def split_rows(df: DataFrame, split: str) -> DataFrame:
    """Rows of one split: 'all', 'train' (training year) or 'test' (test year)."""
    if split == "all":
        return df
    year = TRAIN_YEAR if split == "train" else TEST_YEAR
    return df.where(F.col("code_presentation").contains(year))


def cohort_split(snapshot: DataFrame) -> DataFrame:
    """Each snapshot row once for every cohort it belongs to, 'train' or 'test'; rows of
    neither appear once with a null cohort."""
    cohorts = F.array_compact(F.array(*(
        F.when(F.col("code_presentation").contains(year), F.lit(name)) for name, year in (("train", TRAIN_YEAR), ("test", TEST_YEAR)))))
    return snapshot.select(*ENROLMENT_KEY, "is_at_risk", F.explode_outer(cohorts).alias("cohort"))


def class_balance(student_info: DataFrame) -> DataFrame:
    """Count and share of each label among labelled rows, overall and per cohort.

    One pass: each labelled row is tagged with every split it belongs to and the
    counts are a single grouped aggregation; shares divide by the split total.
    """
    labelled = labelled_enrolments(student_info).select("code_presentation", "is_at_risk")
    tagged = labelled.select(
        "is_at_risk",
        F.explode(
            F.array_compact(
                F.array(
                    F.lit("all"),
                    F.when(F.col("code_presentation").contains(TRAIN_YEAR), F.lit("train")),
                    F.when(F.col("code_presentation").contains(TEST_YEAR), F.lit("test")),
                )
            )
        ).alias("split"),
    )
    counts = tagged.groupBy("split", "is_at_risk").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    totals = counts.groupBy("split").agg(F.sum("rows").alias("_total"))
    # Both sides are at most (3 splits x 2 labels) rows.
    return counts.join(F.broadcast(totals), "split").select(
        "split", F.col("is_at_risk").cast("int"), "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def dataset_shape(labelled: DataFrame, snapshot: DataFrame, panel: DataFrame) -> DataFrame:
    """Rows, columns and distinct enrolments of three datasets, overall and per cohort."""
    parts = []
    for name, df in (("labelled", labelled), ("snapshot", snapshot), ("panel", panel)):
        ncols = len(df.columns)
        tagged = df.select(
            *ENROLMENT_KEY,
            F.explode(
                F.array_compact(
                    F.array(
                        F.lit("all"),
                        F.when(F.col("code_presentation").contains(TRAIN_YEAR), F.lit("train")),
                        F.when(F.col("code_presentation").contains(TEST_YEAR), F.lit("test")),
                    )
                )
            ).alias("split"),
        )
        # Pre-reduce to one row per (split, key) with its multiplicity, so the
        # distinct-key count needs no second pass over the wide panel.
        per_key = tagged.groupBy("split", *ENROLMENT_KEY).agg(F.count(F.lit(1)).alias("_n"))
        shape = per_key.groupBy("split").agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("enrolments")
        )
        parts.append(shape.select(F.lit(name).alias("dataset"), "split", "rows", F.lit(ncols).alias("columns"), "enrolments"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Splits with no rows still get a row of zeros.
    frame = out.sparkSession.createDataFrame(
        [(d, s) for d in ("labelled", "snapshot", "panel") for s in ("all", "train", "test")], "dataset string, split string"
    )
    ncols = {"labelled": len(labelled.columns), "snapshot": len(snapshot.columns), "panel": len(panel.columns)}
    col_expr = F.when(F.col("dataset") == "labelled", ncols["labelled"]).when(F.col("dataset") == "snapshot", ncols["snapshot"]).otherwise(ncols["panel"])
    return frame.join(out.drop("columns"), ["dataset", "split"], "left").select(
        "dataset",
        "split",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        col_expr.cast("int").alias("columns"),
        F.coalesce("enrolments", F.lit(0)).cast("bigint").alias("enrolments"),
    )


def labelled_table(student_info: DataFrame) -> DataFrame:
    """Labelled rows: all enrolment columns plus the label (final result kept)."""
    from dropsignal.functions.columns import at_risk_label

    return student_info.select("*", at_risk_label().alias("is_at_risk")).where(F.col("is_at_risk").isNotNull())


def fit_levels(student_info: DataFrame) -> OneHotLevels:
    """Category levels from all labelled rows (both cohorts, before the split)."""
    return fit_one_hot(labelled_enrolments(student_info), CATEGORY_COLUMNS)


def one_hot(student_info: DataFrame, levels: OneHotLevels | None = None) -> DataFrame:
    """Long-form one-hot indicators of the labelled rows."""
    labelled = labelled_enrolments(student_info)
    lv = levels or fit_one_hot(labelled, CATEGORY_COLUMNS)
    return one_hot_long(labelled, lv, ENROLMENT_KEY)


# Numeric inputs of the sequence model's static branch; its one-hot indicators follow them.
STATIC_NUMERIC = ["num_of_prev_attempts", "studied_credits"]


def static_features(levels: OneHotLevels) -> F.Column:
    """The sequence model's unscaled static features, as one array."""
    return F.array(*[F.col(c).cast("double") for c in STATIC_NUMERIC], *levels.expressions())


@dataclass(frozen=True)
class ForestFeatures:
    """The forest's feature space: numeric columns then one-hot indicators.

    Feature values travel as one ``raw`` array<double> in this order, so that
    indicator names differing only in letter case never collide as column names.
    """

    levels: OneHotLevels
    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.levels.names]

    def raw(self) -> F.Column:
        return F.array(*[F.col(c).cast("double") for c in self.numeric], *self.levels.expressions())

    def wide(self, snapshot: DataFrame, extra: list[str] | None = None) -> DataFrame:
        """Snapshot rows as key, label, ``extra`` and the ``raw`` feature array."""
        keep = [*ENROLMENT_KEY, "is_at_risk", *(extra or [])]
        return snapshot.select(*keep, self.raw().alias("raw"))


def standard_scale(train_wide: DataFrame, features: list[str]) -> ScalerStats:
    """Training-cohort mean and population deviation (1 where 0) of every feature."""
    return fit_array_scaler(train_wide, "raw", features)


def class_weights(train_rows: DataFrame) -> DataFrame:
    """Balanced class weights of the training rows (at most two rows)."""
    return balanced_weights(train_rows, "is_at_risk")


def scaled_feature_rows(snapshot: DataFrame, levels: OneHotLevels) -> DataFrame:
    """Long-form scaled features of both cohorts with training class weights."""
    feats = ForestFeatures(levels)
    wide = feats.wide(snapshot.withColumn("cohort", cohort()), ["cohort"]).where(F.col("cohort").isNotNull())
    train = wide.where(F.col("cohort") == "train")
    stats = standard_scale(train, feats.names)
    weights = {int(r["is_at_risk"]): float(r["weight"]) for r in class_weights(train).collect()}
    weight = F.lit(None).cast("double")
    for label, w in weights.items():
        weight = F.when(F.col("is_at_risk") == label, F.lit(w)).otherwise(weight)
    names = F.array(*[F.lit(f) for f in feats.names])
    return wide.select(
        *ENROLMENT_KEY,
        "cohort",
        "is_at_risk",
        F.posexplode(scale_array_column("raw", stats)).alias("i", "value"),
        F.when(F.col("cohort") == "train", weight).alias("weight"),
    ).select(
        *ENROLMENT_KEY,
        "cohort",
        "is_at_risk",
        F.element_at(names, F.col("i") + 1).alias("feature"),
        "value",
        F.col("weight").cast("double"),
    )


def sequence_cohorts(packed: DataFrame, split: Column | None = None) -> DataFrame:
    """Packed sequences of the two cohorts with studied credits known, tagged by cohort.

    ``split`` says which rows are 'train' and which 'test', by default by presentation year."""
    tagged = packed.where(F.col("studied_credits").isNotNull()).withColumn("cohort", cohort() if split is None else split)
    return tagged.where(F.col("cohort").isNotNull())


def fit_channel_scaler(train_sequences: DataFrame, day_count: int) -> ScalerStats:
    """Mean and population deviation of each channel, pooled over all days of all
    training enrolments (filled zeros included).

    Computed from per-row sums and sums of squares of the arrays, so the sequences
    are never exploded: one aggregation over one row per enrolment.
    """
    def _sums(col: str):
        x = F.col(col)
        s1 = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v.cast("double"))
        s2 = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double"))
        return s1, s2

    c1, c2 = _sums("clicks")
    d1, d2 = _sums("scores")
    row = train_sequences.agg(
        F.sum(c1).alias("c1"), F.sum(c2).alias("c2"), F.sum(d1).alias("d1"), F.sum(d2).alias("d2"), F.count(F.lit(1)).alias("n")
    ).collect()[0]
    n = (row["n"] or 0) * day_count
    means, scales = [], []
    for s1, s2 in ((row["c1"], row["c2"]), (row["d1"], row["d2"])):
        if not n:
            means.append(0.0)
            scales.append(1.0)
            continue
        m = s1 / n
        var = max(s2 / n - m * m, 0.0)
        sd = var ** 0.5
        means.append(m)
        scales.append(sd if sd > 0 else 1.0)
    return ScalerStats(list(CHANNELS), means, scales)


def scale_array(col: str, mean: float, scale: float) -> F.Column:
    return F.transform(F.col(col), lambda v: (v.cast("double") - F.lit(mean)) / F.lit(scale))


def sequence_tensors(sequences: DataFrame, stats: ScalerStats) -> DataFrame:
    """Scaled channel arrays per enrolment of both cohorts, day order kept."""
    return sequences.select(
        *ENROLMENT_KEY,
        "cohort",
        scale_array("clicks", stats.mean[0], stats.scale[0]).alias("clicks"),
        scale_array("scores", stats.mean[1], stats.scale[1]).alias("scores"),
        "is_at_risk",
    )


def first_n_entities(enrolments: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` enrolments in key order, with their 1-based position.

    A top-k: each partition keeps its own first ``n`` before one task merges them,
    so the final task sees at most partitions x ``n`` rows.
    """
    from pyspark.sql.window import Window

    top = enrolments.select(*ENROLMENT_KEY).orderBy(*ENROLMENT_KEY).limit(n)
    order = Window.orderBy(*ENROLMENT_KEY)
    return top.select(F.row_number().over(order).cast("int").alias("position"), *ENROLMENT_KEY)


def background_sample(enrolments: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of ``n`` distinct enrolments without replacement.

    Every enrolment gets a pseudo-random rank from a keyed hash of the seed and its
    key; the ``n`` smallest ranks are taken (ties broken by the key), which is a
    uniform draw without replacement that the same seed and data always repeat.
    """
    distinct = enrolments.select(*ENROLMENT_KEY).distinct()
    rank = F.sha2(F.concat_ws("\u0001", F.lit(str(seed)), *[F.col(c).cast("string") for c in ENROLMENT_KEY]), 256)
    return distinct.withColumn("_rank", rank).orderBy("_rank", *ENROLMENT_KEY).limit(n).select(*ENROLMENT_KEY)
