"""Keeping the snapshot feature table current as click and submission batches arrive.

Instead of recomputing from the whole click log, a per-enrolment activity state is
kept: click sum, the set of sites and the set of days seen before the snapshot
day (both bounded by the course, not by activity), and the running sum and
counts of early scores. Merging a batch aggregates only the batch by enrolment,
combines it with the current state of the keys it touches, and appends those keys'
new state under ``state/upto=<id>`` and their refreshed feature rows under
``features/upto=<id>``. The current state and the current feature table are the
latest rows per key across batches; enrolments without activity have zero features.

Batches are merged in increasing id order. A merged batch is recorded under
``merged/batch=<id>``; merging it again changes nothing, and a merge interrupted
between or within its writes is finished by merging the batch again: every attempt
writes to a folder of its own, and only complete ones are read.

Every ``compact_every`` merged batches the current state (one row per key) is
written under ``compacted/upto=<id>``, and the feature table under
``feature_table/upto=<id>``. Reading either then takes the latest
compaction plus the batches after it (a partition filter on the batch column), so
a merge reads at most ``compact_every`` batch folders however many came before.
An interrupted compaction leaves no ``_SUCCESS`` marker and is ignored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from dropsignal.keys import ENROLMENT_KEY, SNAPSHOT_DAY
from dropsignal.operators.cleaning import early_submissions, labelled_enrolments
from dropsignal.plans.snapshot import assemble_snapshot
from dropsignal.workspace import complete_compactions, new_attempt_id, numbered_folders
from dropsignal.workspace import path_exists as _exists

# Merged batches between two compactions of the activity state.
COMPACT_EVERY = 8

STATE_SCHEMA = T.StructType(
    [
        T.StructField("id_student", T.LongType()),
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("sites", T.ArrayType(T.LongType())),
        T.StructField("days", T.ArrayType(T.IntegerType())),
        T.StructField("score_sum", T.DoubleType()),
        T.StructField("scored", T.LongType()),
        T.StructField("submitted", T.LongType()),
    ]
)


def batch_state(student_vle: DataFrame, student_assessment: DataFrame, assessments: DataFrame, day: int = SNAPSHOT_DAY) -> DataFrame:
    """The activity state contributed by one batch, one row per enrolment key."""
    clicks = (
        student_vle.where(F.col("date") < day)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.coalesce(F.sum("sum_click"), F.lit(0)).cast("bigint").alias("clicks"),
            F.collect_set("id_site").alias("sites"),
            F.collect_set("date").alias("days"),
        )
    )
    scores = (
        early_submissions(student_assessment, assessments, day)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.sum("score_num").alias("score_sum"),
            F.count("score_num").cast("bigint").alias("scored"),
            F.count(F.lit(1)).cast("bigint").alias("submitted"),
        )
    )
    both = clicks.join(scores, ENROLMENT_KEY, "full")
    return _normalise(both)


def _normalise(df: DataFrame) -> DataFrame:
    return df.select(
        *ENROLMENT_KEY,
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("sites", F.array().cast("array<bigint>")).alias("sites"),
        F.coalesce("days", F.array().cast("array<int>")).alias("days"),
        F.col("score_sum").cast("double").alias("score_sum"),
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
        F.coalesce("submitted", F.lit(0)).cast("bigint").alias("submitted"),
    )


def combine(old: DataFrame, new: DataFrame) -> DataFrame:
    """State of each key of ``new`` after adding it to its ``old`` state (if any)."""
    o = old.select(*ENROLMENT_KEY, *[F.col(c).alias(f"o_{c}") for c in STATE_SCHEMA.fieldNames()[3:]])
    j = new.join(o, ENROLMENT_KEY, "left")
    return j.select(
        *ENROLMENT_KEY,
        (F.col("clicks") + F.coalesce("o_clicks", F.lit(0))).cast("bigint").alias("clicks"),
        F.array_union("sites", F.coalesce("o_sites", F.array().cast("array<bigint>"))).alias("sites"),
        F.array_union("days", F.coalesce("o_days", F.array().cast("array<int>"))).alias("days"),
        F.when(F.col("score_sum").isNull() & F.col("o_score_sum").isNull(), F.lit(None).cast("double"))
        .otherwise(F.coalesce("score_sum", F.lit(0.0)) + F.coalesce("o_score_sum", F.lit(0.0)))
        .alias("score_sum"),
        (F.col("scored") + F.coalesce("o_scored", F.lit(0))).cast("bigint").alias("scored"),
        (F.col("submitted") + F.coalesce("o_submitted", F.lit(0))).cast("bigint").alias("submitted"),
    )


def state_features(labelled: DataFrame, state: DataFrame) -> DataFrame:
    """Snapshot feature rows of labelled enrolments from the activity state."""
    activity = state.where(F.size("days") > 0).select(
        *ENROLMENT_KEY,
        F.col("clicks").alias("total_clicks_early"),
        F.size("sites").cast("bigint").alias("distinct_clicks_early"),
        F.size("days").cast("bigint").alias("days_active_early"),
    )
    assessment = state.where(F.col("submitted") > 0).select(
        *ENROLMENT_KEY,
        F.try_divide(F.col("score_sum"), F.col("scored").cast("double")).alias("avg_score_early"),
        F.col("submitted").alias("num_assess_submitted_early"),
    )
    return assemble_snapshot(labelled, activity, assessment)


class SnapshotRefresher:
    """Merges batches into the activity state and feature table under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        student_info: DataFrame,
        assessments: DataFrame,
        day: int = SNAPSHOT_DAY,
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.student_info = student_info
        self.assessments = assessments
        self.day = day
        self.compact_every = max(1, compact_every)

    def _compactions(self) -> dict[int, str]:
        """Complete compactions: batch id they cover up to -> folder."""
        return complete_compactions(self.spark, f"{self.root}/compacted")

    def _states(self) -> dict[int, str]:
        """The states that merged batches wrote, by batch id; a stopped attempt has none."""
        return complete_compactions(self.spark, f"{self.root}/state")

    def _state_upto(self, batch_id: int | None, keys: DataFrame | None = None) -> DataFrame:
        """State after every merged batch with id below ``batch_id`` (all when None),
        of the enrolments in ``keys`` (all when None)."""
        bases = {m: f for m, f in self._compactions().items() if batch_id is None or m < batch_id}
        since = max(bases) if bases else None
        parts = []
        if since is not None:
            base = self.spark.read.schema(STATE_SCHEMA).parquet(bases[since])
            parts.append(base.withColumn("batch", F.lit(since).cast("long")))
        for batch, folder in self._states().items():
            if (batch_id is None or batch < batch_id) and (since is None or batch > since):
                parts.append(self.spark.read.schema(STATE_SCHEMA).parquet(folder).withColumn("batch", F.lit(batch).cast("long")))
        if not parts:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        log = parts[0]
        for part in parts[1:]:
            log = log.unionByName(part)
        if keys is not None:
            log = log.join(keys, ENROLMENT_KEY, "left_semi")
        values = STATE_SCHEMA.fieldNames()[3:]
        latest = log.groupBy(*ENROLMENT_KEY).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return latest.select(*ENROLMENT_KEY, *[F.col(f"_v.{v}").alias(v) for v in values])

    def _compact_if_due(self, batch_id: int) -> None:
        """Write the state as of ``batch_id`` once ``compact_every`` batches have
        been merged since the last compaction."""
        done = self._compactions()
        since = max((m for m in done if m <= batch_id), default=None)
        merged = numbered_folders(self.spark, f"{self.root}/merged", "batch=")
        pending = [b for b in merged if b <= batch_id and (since is None or b > since)]
        if len(pending) < self.compact_every:
            return
        self.current_features().write.parquet(f"{self.root}/feature_table/upto={batch_id}/{new_attempt_id()}")
        target = f"{self.root}/compacted/upto={batch_id}/{new_attempt_id()}"
        self._state_upto(batch_id + 1).write.parquet(target)

    def merged(self, batch_id: int) -> bool:
        return _exists(self.spark, f"{self.root}/merged/batch={batch_id}/_SUCCESS")

    def merge(self, batch_id: int, student_vle: DataFrame, student_assessment: DataFrame) -> bool:
        """Merge one batch; returns False when it was merged before (nothing done)."""
        if self.merged(batch_id):
            return False
        if batch_id not in self._states():
            # Its keys choose the earlier states, which it then joins: without a copy the batch would be read for each.
            new = batch_state(student_vle, student_assessment, self.assessments, self.day).persist(StorageLevel.DISK_ONLY)
            target = f"{self.root}/state/upto={batch_id}/{new_attempt_id()}"
            try:
                combine(self._state_upto(batch_id, new.select(*ENROLMENT_KEY)), new).write.parquet(target)
            finally:
                new.unpersist()
        if batch_id not in complete_compactions(self.spark, f"{self.root}/features"):
            changed = self.spark.read.schema(STATE_SCHEMA).parquet(self._states()[batch_id])
            labelled = labelled_enrolments(self.student_info).join(changed.select(*ENROLMENT_KEY), ENROLMENT_KEY, "left_semi")
            state_features(labelled, changed).write.parquet(f"{self.root}/features/upto={batch_id}/{new_attempt_id()}")
        self.spark.createDataFrame([(batch_id,)], "batch long").write.mode("append").parquet(f"{self.root}/merged/batch={batch_id}")
        self._compact_if_due(batch_id)
        return True

    def current_state(self) -> DataFrame:
        return self._state_upto(None)

    def current_features(self) -> DataFrame:
        """The snapshot feature table as of every merged batch: for each enrolment, the
        rows written by the last batch that changed it."""
        table = complete_compactions(self.spark, f"{self.root}/feature_table")
        since = max(table, default=-1)
        batches = complete_compactions(self.spark, f"{self.root}/features")
        folders = {since: table[since]} if table else {}
        folders |= {batch: folder for batch, folder in batches.items() if batch > since}
        idle = state_features(labelled_enrolments(self.student_info), self.spark.createDataFrame([], STATE_SCHEMA))
        log = idle.withColumn("_batch", F.lit(-2))
        for batch, folder in folders.items():
            log = log.unionByName(self.spark.read.schema(idle.schema).parquet(folder).withColumn("_batch", F.lit(batch)))
        latest = F.max("_batch").over(Window.partitionBy(*ENROLMENT_KEY))
        return log.withColumn("_latest", latest).where("_batch = _latest").drop("_batch", "_latest")
