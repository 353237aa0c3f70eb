"""Fitted feature preparation: one-hot levels, standardisation and class weights.

Fitting runs as Spark aggregations; only the small fitted state (levels, one mean
and one scale per feature, one weight per class) is brought to the driver, and it is
applied back as plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropsignal.keys import CATEGORY_COLUMNS


@dataclass(frozen=True)
class OneHotLevels:
    """Sorted levels per category column; the first level of each is dropped."""

    levels: dict[str, list[str]]

    @property
    def indicators(self) -> list[tuple[str, str, str]]:
        """(column, level, indicator name) for every encoded level, in encoding order."""
        out = []
        for column, levels in self.levels.items():
            for level in levels[1:]:
                out.append((column, level, f"{column}_{level}"))
        return out

    @property
    def names(self) -> list[str]:
        return [name for _, _, name in self.indicators]

    def expressions(self) -> list[Column]:
        """One unnamed 0/1 double expression per indicator, in encoding order.

        Indicator names can differ only in letter case (for example two spellings
        of one region), so they are kept as positions in an array, not as column
        names, which Spark resolves case-insensitively.
        """
        return [
            F.coalesce((F.col(column) == F.lit(level)).cast("double"), F.lit(0.0))
            for column, level, _ in self.indicators
        ]

    def long_form(self) -> Column:
        """An array of (indicator, value) structs, for exploding into long form."""
        return F.array(
            *[
                F.struct(
                    F.lit(name).alias("indicator"),
                    F.coalesce((F.col(column) == F.lit(level)).cast("int"), F.lit(0)).alias("value"),
                )
                for column, level, name in self.indicators
            ]
        )


def fit_one_hot(df: DataFrame, columns: list[str] | None = None, max_levels: int = 10_000) -> OneHotLevels:
    """Distinct non-null values per column, sorted by code point.

    The distinct (column, level) pairs are found by a distributed aggregation; only
    the pairs reach the driver, and more than ``max_levels`` of them is an error
    rather than a silent truncation.
    """
    cols = columns or CATEGORY_COLUMNS
    pairs = (
        df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in cols])).alias("p"))
        .select("p.column", "p.level")
        .where(F.col("level").isNotNull())
        .distinct()
    )
    rows = pairs.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"more than {max_levels} category levels; refusing to one-hot encode")
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        levels[r["column"]].append(r["level"])
    return OneHotLevels({c: sorted(v) for c, v in levels.items()})


def one_hot_long(df: DataFrame, levels: OneHotLevels, keep: list[str]) -> DataFrame:
    """One row per input row and encoded level: ``keep`` columns, indicator, value."""
    if not levels.indicators:
        return df.select(*keep, F.lit(None).cast("string").alias("indicator"), F.lit(None).cast("int").alias("value")).limit(0)
    return df.select(*keep, F.inline(levels.long_form()))


@dataclass(frozen=True)
class ScalerStats:
    """Per-feature mean and scale (population deviation, 1 where it is 0)."""

    features: list[str]
    mean: list[float]
    scale: list[float]

    def to_frame(self, spark: SparkSession, name: str = "feature") -> DataFrame:
        schema = T.StructType(
            [T.StructField(name, T.StringType()), T.StructField("mean", T.DoubleType()), T.StructField("scale", T.DoubleType())]
        )
        return spark.createDataFrame(list(zip(self.features, self.mean, self.scale)), schema)

def fit_array_scaler(df: DataFrame, array_col: str, names: list[str]) -> ScalerStats:
    """Mean and population deviation of each element of an array column, one job."""
    aggs = []
    for i in range(len(names)):
        x = F.col(array_col)[i].cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    means, scales = [], []
    for i in range(len(names)):
        m, sd = row[f"m{i}"], row[f"s{i}"]
        means.append(float(m) if m is not None else 0.0)
        scales.append(float(sd) if sd is not None and sd != 0.0 else 1.0)
    return ScalerStats(list(names), means, scales)


def scale_array_column(array_col: str, stats: ScalerStats) -> Column:
    """The array with element i standardised by feature i's mean and scale."""
    return F.array(
        *[(F.col(array_col)[i] - F.lit(stats.mean[i])) / F.lit(stats.scale[i]) for i in range(len(stats.features))]
    )


def balanced_weights(df: DataFrame, label: str = "is_at_risk") -> DataFrame:
    """Per label value: its row count and weight ``n / (2 * n_c)`` for a binary label.

    With both labels present the weighted row count equals the row count. The
    grouped counts are at most two rows, so the window over them is trivial.
    """
    from pyspark.sql.window import Window

    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("rows").cast("bigint").alias("rows"),
        (F.sum("rows").over(everything) / (F.lit(2.0) * F.col("rows"))).cast("double").alias("weight"),
    )
