"""The sequence flow: a recurrent classifier over 91-day click and score sequences
plus static features, trained on the earlier cohort and scored on the later one,
with its training history, evaluation and DeepLIFT explanations.

The model is fitted on at most ``MAX_TRAINING_ROWS`` training enrolments, chosen by a hash
of their keys, by mini-batch Adam in one task; a corpus of any size is trained the same
way. Only the weights after each epoch (a few thousand numbers) reach the driver. Scoring
and history cover all enrolments with narrow maps and Spark aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from dropsignal.keys import CHANNELS, ENROLMENT_KEY, SNAPSHOT_DAY
from dropsignal.operators import evaluation
from dropsignal.operators.encoding import fit_array_scaler, scale_array_column
from dropsignal.plans import panel, prepare
from dropsignal.plans.scoring import save_preparation
from dropsignal.sources.tables import read_tables
from dropsignal.workers import ship_package, spread_evenly
from dropsignal.workspace import ensure_checkpoint_dir, new_run_dir

EPOCHS = 10
BATCH = 64
SEED = 42
# Enrolments used for the fit; more add little to a model with a few thousand weights.
MAX_TRAINING_ROWS = 50_000

_TENSOR_COLS = [*ENROLMENT_KEY, "cohort", "is_at_risk", "clicks", "scores", "static"]


@dataclass
class SequenceRun:
    run_dir: str
    static_names: list[str]
    tensors: DataFrame  # key, cohort, is_at_risk, clicks, scores, static (all scaled)
    epoch_params: list[np.ndarray] = field(default_factory=list)
    shapes: dict | None = None
    weights: dict[int, float] = field(default_factory=dict)

    @property
    def final_params(self) -> np.ndarray:
        return self.epoch_params[-1]


def _arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    clicks = np.stack(pdf["clicks"].to_numpy()).astype(np.float64)
    scores = np.stack(pdf["scores"].to_numpy()).astype(np.float64)
    static = np.stack(pdf["static"].to_numpy()).astype(np.float64)
    return np.stack([clicks, scores], axis=2), static


def build_tensors(
    student_info: DataFrame,
    student_vle: DataFrame,
    student_assessment: DataFrame,
    assessments: DataFrame,
    run_dir: str | None = None,
    split: Column | None = None,
):
    """Scaled model inputs of both cohorts and the static feature names.

    Sequences come from uniquely labelled enrolments with known studied credits;
    channels are standardised with statistics pooled over all training days,
    static features (attempts, credits, one-hot categories) with training means
    and population deviations. With ``run_dir``, the sequences and all that scoring needs
    to prepare others alike are saved there. ``split`` says which rows are 'train' and which
    'test', by default by the presentation's year.
    """
    packed = panel.packed_sequences(student_info, student_vle, student_assessment, assessments)
    seqs = prepare.sequence_cohorts(packed, split)
    if run_dir:
        # Both scalers and the tensors read the sequences: write them once so the
        # click log is scanned once.
        seqs.write.parquet(f"{run_dir}/sequences")
        seqs = seqs.sparkSession.read.parquet(f"{run_dir}/sequences")
    levels = prepare.fit_levels(student_info)
    static_names = [*prepare.STATIC_NUMERIC, *levels.names]
    with_raw = seqs.withColumn("static_raw", prepare.static_features(levels))
    train = with_raw.where(F.col("cohort") == "train")
    chan = prepare.fit_channel_scaler(train, SNAPSHOT_DAY + 1)
    stat = fit_array_scaler(train, "static_raw", static_names)
    if run_dir:
        save_preparation(seqs.sparkSession, f"{run_dir}/preparation", levels, stat, chan)
    tensors = with_raw.select(
        *ENROLMENT_KEY,
        "cohort",
        "is_at_risk",
        prepare.scale_array("clicks", chan.mean[0], chan.scale[0]).alias("clicks"),
        prepare.scale_array("scores", chan.mean[1], chan.scale[1]).alias("scores"),
        scale_array_column("static_raw", stat).alias("static"),
    )
    return tensors, static_names


def train_sequence_model(
    spark: SparkSession,
    tensors: DataFrame,
    static_names: list[str],
    run_dir: str,
    epochs: int = EPOCHS,
    batch: int = BATCH,
    seed: int = SEED,
    max_rows: int = MAX_TRAINING_ROWS,
) -> SequenceRun:
    """Train on a bounded sample of the training cohort; keeps each epoch's weights."""
    from dropsignal.operators import gru

    ensure_checkpoint_dir(spark)
    ship_package(spark)
    train = tensors.where(F.col("cohort") == "train")
    counts = {int(r["is_at_risk"]): int(r["n"]) for r in train.groupBy("is_at_risk").agg(F.count(F.lit(1)).alias("n")).collect()}
    weights = {label: sum(counts.values()) / (2.0 * n) for label, n in counts.items()}
    weight = F.lit(1.0)
    for label, w in weights.items():
        weight = F.when(F.col("is_at_risk") == label, F.lit(w)).otherwise(weight)
    # The hashes alone tell which rows can be among the first: only these go on to one task.
    order = F.xxhash64(*ENROLMENT_KEY)
    last = train.select(order.alias("h")).orderBy("h").limit(max_rows).agg(F.max("h")).first()[0]
    sample = (
        train.where(order <= F.lit(last))
        .select(*ENROLMENT_KEY, "is_at_risk", weight.alias("weight"), "clicks", "scores", "static")
        .orderBy(order, *ENROLMENT_KEY)
        .limit(max_rows)
        .coalesce(1)
        .checkpoint(eager=True)
    )
    shapes = gru.shapes_for(len(CHANNELS), len(static_names))

    def fit(batches):
        from dropsignal.operators import gru as model

        frames = [b for b in batches if not b.empty]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(ENROLMENT_KEY, kind="stable")
        seq, stat = _arrays(pdf)
        y = pdf["is_at_risk"].to_numpy(dtype=np.float64)
        w = pdf["weight"].to_numpy(dtype=np.float64)
        params = model.init_params(len(CHANNELS), len(static_names), seed)
        m, v = ({k: np.zeros_like(x) for k, x in params.items()} for _ in range(2))
        step = 0
        for epoch in range(1, epochs + 1):
            step = model.train_epoch(params, m, v, step, seq, stat, y, w, batch, np.random.default_rng([seed, epoch, 0]))
            yield pd.DataFrame({"epoch": [epoch], "params": [model.flatten(params)]})

    fitted = sorted(sample.mapInPandas(fit, "epoch int, params array<double>").collect())
    return SequenceRun(run_dir, static_names, tensors, [np.asarray(r["params"]) for r in fitted], shapes, weights)


_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("id_student", T.LongType()),
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("cohort", T.StringType()),
        T.StructField("is_at_risk", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("p", T.DoubleType()),
    ]
)


def score_epochs(spark: SparkSession, run: SequenceRun, rows: DataFrame, epochs: list[int]) -> DataFrame:
    """(key, cohort, is_at_risk, epoch, p) for every row under each listed epoch's weights."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast({e: run.epoch_params[e - 1] for e in epochs})
    shapes = run.shapes

    def score(batches):
        from dropsignal.operators import gru as model

        for pdf in batches:
            if pdf.empty:
                continue
            seq, stat = _arrays(pdf)
            for e, flat in shared.value.items():
                p = model.predict(model.unflatten(flat, shapes), seq, stat)
                yield pd.DataFrame(
                    {
                        "id_student": pdf["id_student"].to_numpy(),
                        "code_module": pdf["code_module"].to_numpy(),
                        "code_presentation": pdf["code_presentation"].to_numpy(),
                        "cohort": pdf["cohort"].to_numpy(),
                        "is_at_risk": pdf["is_at_risk"].to_numpy(),
                        "epoch": np.full(len(pdf), e, dtype=np.int32),
                        "p": p,
                    }
                )

    return spread_evenly(rows.select(*_TENSOR_COLS), *ENROLMENT_KEY).mapInPandas(score, _SCORE_SCHEMA)


def predictions(spark: SparkSession, run: SequenceRun) -> DataFrame:
    """Final-model test predictions: key, is_at_risk, p, predicted."""
    test = run.tensors.where(F.col("cohort") == "test")
    scored = score_epochs(spark, run, test, [len(run.epoch_params)])
    return scored.select(*ENROLMENT_KEY, "is_at_risk", "p", evaluation.predicted_class("p").alias("predicted"))


def training_history(spark: SparkSession, run: SequenceRun) -> DataFrame:
    """Per epoch and split: loss, accuracy, precision, recall and 200-threshold AUC.

    All epochs are scored in one pass. One aggregation by bucket of the probability, at
    most 199 per (epoch, split), carries every sum; the measures are rolled up from it.
    """
    epochs = list(range(1, len(run.epoch_params) + 1))
    scored = score_epochs(spark, run, run.tensors, epochs).withColumn(
        "split", F.when(F.col("cohort") == "train", F.lit("train")).otherwise(F.lit("validation"))
    )
    weight = F.lit(1.0)
    for label, w in run.weights.items():
        weight = F.when((F.col("split") == "train") & (F.col("is_at_risk") == label), F.lit(w)).otherwise(weight)
    q = F.least(F.greatest(F.col("p"), F.lit(1e-7)), F.lit(1 - 1e-7))
    y = F.col("is_at_risk").cast("double")
    bce = -(y * F.log(q) + (1 - y) * F.log(1 - q))
    yhat = evaluation.predicted_class("p")
    at_risk = F.col("is_at_risk") == 1
    bucket = F.greatest(F.ceil(F.col("p") * (evaluation.AUC_THRESHOLDS - 1)), F.lit(1))
    per_bucket = scored.groupBy("epoch", "split", bucket.alias("b")).agg(
        F.sum(weight * bce).alias("loss"),
        F.count_if(at_risk & (yhat == 1)).alias("tp"),
        F.count_if(~at_risk & (yhat == 1)).alias("fp"),
        F.count_if(at_risk & (yhat == 0)).alias("fn"),
        F.count_if(~at_risk & (yhat == 0)).alias("tn"),
        F.count_if(at_risk).alias("pos"),
        F.count_if(~at_risk).alias("neg"),
    )
    below = Window.partitionBy("epoch", "split").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    measures = (
        per_bucket.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
        .groupBy("epoch", "split")
        .agg(
            F.try_divide(F.sum(pairs), (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"),
            (F.sum("loss") / F.sum(F.col("pos") + F.col("neg"))).alias("loss"),
            *[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")],
            F.sum(F.col("pos") + F.col("neg")).alias("n"),
        )
    )
    return measures.select(
        F.col("epoch").cast("int"),
        "split",
        F.col("loss").cast("double"),
        evaluation.accuracy_col().alias("accuracy"),
        evaluation.precision_col().alias("precision"),
        evaluation.recall_col().alias("recall"),
        F.coalesce(F.col("auc"), F.lit(0.5)).alias("auc"),
    )


def save_weights(spark: SparkSession, run: SequenceRun, path: str) -> None:
    """Writes the final weights as a table: one row per parameter tensor."""
    from dropsignal.operators import gru

    P = gru.unflatten(run.final_params, run.shapes)
    rows = [(k, list(P[k].shape), P[k].ravel().tolist()) for k in gru.PARAM_ORDER]
    spark.createDataFrame(rows, "name string, shape array<int>, values array<double>").coalesce(1).write.parquet(path)


def run_sequence_model(spark: SparkSession, data_dir: str, split: Column | None = None, **kw) -> SequenceRun:
    """Read inputs with explicit schemas, build scaled tensors (written), train.

    ``split`` chooses the cohorts, as in :func:`build_tensors`."""
    ensure_checkpoint_dir(spark)
    t = read_tables(spark, data_dir)
    run_dir = new_run_dir(spark, "sequence_model")
    tensors, static_names = build_tensors(
        t["student_info"], t["student_vle"], t["student_assessment"], t["assessments"], run_dir, split
    )
    path = f"{run_dir}/tensors"
    tensors.write.parquet(path)
    run = train_sequence_model(spark, spark.read.parquet(path), static_names, run_dir, **kw)
    save_weights(spark, run, f"{run_dir}/weights")
    return run


def sequence_report(spark: SparkSession, run: SequenceRun) -> DataFrame:
    """Five test metrics; writes history, test predictions and metrics tables."""
    pred_path = f"{run.run_dir}/test_predictions"
    predictions(spark, run).write.parquet(pred_path)
    preds = spark.read.parquet(pred_path)
    training_history(spark, run).write.parquet(f"{run.run_dir}/history")
    path = f"{run.run_dir}/metrics"
    evaluation.metric_table(preds).write.parquet(path)
    return spark.read.parquet(path)


_ATTR_SCHEMA = T.StructType(
    [
        T.StructField("id_student", T.LongType()),
        T.StructField("code_module", T.StringType()),
        T.StructField("code_presentation", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("date", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("phi", T.DoubleType()),
        T.StructField("base_value", T.DoubleType()),
    ]
)


def sequence_attributions(
    spark: SparkSession, run: SequenceRun, explained: int = 500, background: int = 100, seed: int = SEED
) -> DataFrame:
    """DeepLIFT attributions of the first ``explained`` test enrolments (key order)
    against a reproducible sample of ``background`` training enrolments.

    The background is bounded by ``background`` rows and broadcast; each task
    explains its share of the explained rows against all of it.
    """
    ship_package(spark)
    tensors = run.tensors
    first = prepare.first_n_entities(tensors.where(F.col("cohort") == "test"), explained).select(*ENROLMENT_KEY)
    rows = tensors.join(F.broadcast(first), ENROLMENT_KEY)
    bg_keys = prepare.background_sample(tensors.where(F.col("cohort") == "train"), background, seed)
    bg = tensors.join(F.broadcast(bg_keys), ENROLMENT_KEY).select("clicks", "scores", "static").collect()
    bg_pdf = pd.DataFrame({"clicks": [r["clicks"] for r in bg], "scores": [r["scores"] for r in bg], "static": [r["static"] for r in bg]})
    ref_seq, ref_stat = _arrays(bg_pdf)
    shared = spark.sparkContext.broadcast((run.final_params, ref_seq, ref_stat))
    shapes = run.shapes
    static_names = run.static_names

    def explain(batches):
        from dropsignal.operators import gru as model

        flat, rs, rt = shared.value
        P = model.unflatten(flat, shapes)
        for pdf in batches:
            if pdf.empty:
                continue
            seq, stat = _arrays(pdf)
            phi_seq, phi_stat, _, base = model.deeplift(P, seq, stat, rs, rt)
            n, t_len, _ = seq.shape
            out = []
            for c, name in enumerate(CHANNELS):
                out.append(
                    pd.DataFrame(
                        {
                            "id_student": np.repeat(pdf["id_student"].to_numpy(), t_len),
                            "code_module": np.repeat(pdf["code_module"].to_numpy(), t_len),
                            "code_presentation": np.repeat(pdf["code_presentation"].to_numpy(), t_len),
                            "feature": name,
                            "date": np.tile(np.arange(t_len, dtype=np.int32), n),
                            "value": seq[:, :, c].ravel(),
                            "phi": phi_seq[:, :, c].ravel(),
                            "base_value": base,
                        }
                    )
                )
            k = stat.shape[1]
            out.append(
                pd.DataFrame(
                    {
                        "id_student": np.repeat(pdf["id_student"].to_numpy(), k),
                        "code_module": np.repeat(pdf["code_module"].to_numpy(), k),
                        "code_presentation": np.repeat(pdf["code_presentation"].to_numpy(), k),
                        "feature": np.tile(np.array(static_names, dtype=object), n),
                        "date": pd.array([None] * (n * k), dtype="Int32"),
                        "value": stat.ravel(),
                        "phi": phi_stat.ravel(),
                        "base_value": base,
                    }
                )
            )
            yield pd.concat(out, ignore_index=True)

    parts = max(1, spark.sparkContext.defaultParallelism)
    return rows.select(*_TENSOR_COLS).repartition(parts, *ENROLMENT_KEY).mapInPandas(explain, _ATTR_SCHEMA)


def static_importance(attributions: DataFrame) -> DataFrame:
    """Static features ranked by mean |phi| (ties by name)."""
    per = attributions.where(F.col("date").isNull()).groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    order = Window.orderBy(F.col("mean_abs_phi").desc(), F.col("feature").asc())
    return per.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "mean_abs_phi")


def importance_by_day(attributions: DataFrame) -> DataFrame:
    """Mean |phi| per channel and day (2 x 91 rows)."""
    return (
        attributions.where(F.col("date").isNotNull())
        .groupBy("feature", "date")
        .agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
        .select("feature", F.col("date").cast("int"), "mean_abs_phi")
    )


def explain_sequence_model(spark: SparkSession, run: SequenceRun) -> DataFrame:
    """Attributions (written) plus the static and by-day importance tables."""
    path = f"{run.run_dir}/attributions"
    sequence_attributions(spark, run).write.parquet(path)
    attributions = spark.read.parquet(path)
    static_importance(attributions).write.parquet(f"{run.run_dir}/static_importance")
    importance_by_day(attributions).write.parquet(f"{run.run_dir}/importance_by_day")
    return attributions
