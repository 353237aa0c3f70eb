"""Runnable jobs: each reads the course tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet table per
course table (``student_info.parquet``, ``student_vle.parquet``, ...). Jobs that
persist results write them under a fresh folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dropsignal.keys import SNAPSHOT_DAY
from dropsignal.operators import aggregates, cleaning
from dropsignal.plans import panel as panel_plan
from dropsignal.plans import engagement, prepare
from dropsignal.plans.snapshot import snapshot_features, write_snapshot_features
from dropsignal.sources import csv
from dropsignal.sources.tables import read_table, read_tables
from dropsignal.workers import ship_package
from dropsignal.workspace import ensure_checkpoint_dir, new_run_dir


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# ---- cleaning and per-enrolment aggregates ---------------------------------------

def derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enrolment row's final result and at-risk label."""
    (si,) = _t(spark, data_dir, "student_info")
    return cleaning.derive_label(si)


def join_assessment_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions with their assessment's module, presentation and deadline text."""
    sa, a = _t(spark, data_dir, "student_assessment", "assessments")
    return cleaning.join_assessment_info(sa, a)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions with numeric score and deadline."""
    sa, a = _t(spark, data_dir, "student_assessment", "assessments")
    return cleaning.coerce_numeric(sa, a)


def early_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions handed in and due before the snapshot day."""
    sa, a = _t(spark, data_dir, "student_assessment", "assessments")
    return cleaning.early_submissions(sa, a)


def deadline_known_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions handed in by the snapshot day with a known deadline."""
    sa, a = _t(spark, data_dir, "student_assessment", "assessments")
    return cleaning.deadline_known_submissions(sa, a)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled enrolments without missing studied credits."""
    (si,) = _t(spark, data_dir, "student_info")
    return cleaning.drop_incomplete_rows(si)


def enrolment_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated enrolment keys and whether their rows disagree."""
    (si,) = _t(spark, data_dir, "student_info")
    return cleaning.enrolment_key_check(si)


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early clicks, sites and active days per enrolment key."""
    (vle,) = _t(spark, data_dir, "student_vle")
    return aggregates.activity_features(vle)


def approx_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early activity with sketched distinct counts."""
    (vle,) = _t(spark, data_dir, "student_vle")
    return aggregates.approx_activity_features(vle)


def assessment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early mean score and submission count per enrolment."""
    sa, a = _t(spark, data_dir, "student_assessment", "assessments")
    return aggregates.assessment_features(sa, a)


def daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per enrolment key and day up to the snapshot day."""
    (vle,) = _t(spark, data_dir, "student_vle")
    return aggregates.daily_clicks(vle)


def daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per enrolment and submission day up to the snapshot day."""
    sa, a = _t(spark, data_dir, "student_assessment", "assessments")
    return aggregates.daily_scores(sa, a)


# ---- snapshot features ----------------------------------------------------------

def snapshot_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot feature plan over the four inputs, not yet written."""
    t = read_tables(spark, data_dir)
    return snapshot_features(t["student_info"], t["student_vle"], t["assessments"], t["student_assessment"], SNAPSHOT_DAY)


def snapshot_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot feature table, write it, and return the written table."""
    features = snapshot_features_frame(spark, data_dir)
    return write_snapshot_features(features, f"{new_run_dir(spark, 'snapshot_features')}/features")


def course_files_to_features(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the six course CSV exports into typed tables under ``out_dir``, where every
    other job can read them, and build the snapshot features from these tables.

    Enrolments without a module or presentation code belong to no course and are left out.
    """
    csv.load_course_files(spark, csv_dir, out_dir)
    return snapshot_features_job(spark, out_dir).where("code_module is not null and code_presentation is not null")


def snapshot_input_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every snapshot input by what became of them."""
    from dropsignal.plans import monitoring

    return monitoring.snapshot_input_account(read_tables(spark, data_dir), new_run_dir(spark, "input_account"), SNAPSHOT_DAY)


def cohort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows tagged with their cohort."""
    return prepare.cohort_split(snapshot_features_frame(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label shares overall and per cohort."""
    (si,) = _t(spark, data_dir, "student_info")
    return prepare.class_balance(si)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot indicators of labelled enrolments."""
    (si,) = _t(spark, data_dir, "student_info")
    return prepare.one_hot(si)


# ---- daily panel and sequences --------------------------------------------------

def _panel_inputs(spark: SparkSession, data_dir: str):
    t = read_tables(spark, data_dir)
    return t["student_info"], t["student_vle"], t["student_assessment"], t["assessments"]


def entity_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled enrolment keys crossed with days 0..90."""
    (si,) = _t(spark, data_dir, "student_info")
    return panel_plan.entity_day_grid(si)


def join_daily_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrolment-by-day grid with both daily channels."""
    return panel_plan.join_daily_channels(*_panel_inputs(spark, data_dir))


def daily_panel_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_plan.daily_panel(*_panel_inputs(spark, data_dir))


def daily_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel, write the panel table and return it."""
    path = f"{new_run_dir(spark, 'daily_panel')}/panel"
    daily_panel_frame(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed 91-day click and score sequences of uniquely labelled enrolments."""
    return panel_plan.build_sequences(*_panel_inputs(spark, data_dir))


def first_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One static row and label per uniquely labelled enrolment."""
    (si,) = _t(spark, data_dir, "student_info")
    return panel_plan.first_per_entity(si)


def flatten_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences unpacked to one row per enrolment and day."""
    return panel_plan.flatten_sequence(build_sequences(spark, data_dir))


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and enrolments of the labelled, snapshot and panel datasets."""
    si, vle, sa, a = _panel_inputs(spark, data_dir)
    labelled = prepare.labelled_table(si)
    snap = snapshot_features(si, vle, a, sa)
    pan = panel_plan.daily_panel(si, vle, sa, a)
    return prepare.dataset_shape(labelled, snap, pan)


# ---- forest preparation -----------------------------------------------------------

def _snapshot_and_info(spark: SparkSession, data_dir: str):
    t = read_tables(spark, data_dir)
    snap = snapshot_features(t["student_info"], t["student_vle"], t["assessments"], t["student_assessment"], SNAPSHOT_DAY)
    return t["student_info"], snap


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-cohort mean and scale of every forest feature."""
    si, snap = _snapshot_and_info(spark, data_dir)
    feats = prepare.ForestFeatures(prepare.fit_levels(si))
    train = prepare.split_rows(feats.wide(snap), "train")
    return prepare.standard_scale(train, feats.names).to_frame(spark, "feature")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training cohort of snapshot features."""
    _, snap = _snapshot_and_info(spark, data_dir)
    return prepare.class_weights(prepare.split_rows(snap, "train"))


def scaled_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form scaled, weighted feature rows of both cohorts."""
    si, snap = _snapshot_and_info(spark, data_dir)
    return prepare.scaled_feature_rows(snap, prepare.fit_levels(si))


# ---- forest -------------------------------------------------------------------------

def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest; one summary row per tree."""
    from dropsignal.plans import forest

    return forest.forest_summary(forest.run_forest(spark, data_dir))


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-cohort probabilities and predicted classes of the forest."""
    from dropsignal.plans import forest

    return forest.run_forest(spark, data_dir).predictions


def forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 2013, report accuracy, precision, recall, f1 and ROC area on 2014."""
    from dropsignal.plans import forest

    return forest.forest_report(forest.run_forest(spark, data_dir))


def forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the forest's test predictions."""
    from dropsignal.plans import forest

    return forest.forest_confusion_matrix(forest.run_forest(spark, data_dir))


def forest_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the forest's test predictions with the no-skill diagonal."""
    from dropsignal.plans import forest

    return forest.forest_roc_curve(forest.run_forest(spark, data_dir))


def forest_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley value of every feature for every test row."""
    from dropsignal.plans import forest

    run = forest.run_forest(spark, data_dir)
    return forest.forest_attributions(spark, run.model_path, run.test_rows, run.features)


def forest_base_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's expected at-risk output."""
    from dropsignal.plans import forest

    return forest.forest_base_value(spark, forest.run_forest(spark, data_dir).model_path)


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty forest features by mean absolute attribution."""
    from dropsignal.plans import forest

    run = forest.run_forest(spark, data_dir)
    return forest.global_importance(forest.forest_attributions(spark, run.model_path, run.test_rows, run.features))


def local_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked attributions of the first true positive and true negative."""
    from dropsignal.plans import forest

    return forest.local_explanation(forest.run_forest(spark, data_dir))


def forest_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions, base value, global ranking and exemplar explanations of the forest."""
    from dropsignal.plans import forest

    return forest.explain_forest(forest.run_forest(spark, data_dir))


def early_warning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early in a course the forest recognises at-risk enrolments."""
    from dropsignal.plans import forest

    return forest.early_warning_curve(spark, data_dir)


def term_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test quality of the forest for each term, trained on all terms before it."""
    from dropsignal.plans import forest

    return forest.term_backtest(spark, data_dir)


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree depth and leaf size chosen by cross-validation, and the chosen forest's test quality."""
    from dropsignal.plans import forest_trials

    run_dir = new_run_dir(spark, "forest_tuning")
    si, snap = _snapshot_and_info(spark, data_dir)
    return forest_trials.forest_tuning(spark, si, write_snapshot_features(snap, f"{run_dir}/features"), run_dir)


def withdrawal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who will withdraw within 30 days, forecast on five days of the course."""
    from dropsignal.plans import withdrawal

    tables = read_tables(spark, data_dir) | {"student_registration": read_table(spark, data_dir, "student_registration")}
    return withdrawal.withdrawal_forecast(spark, tables, new_run_dir(spark, "withdrawal_forecast"))


def score_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then score with what was saved every enrolment outside
    the training cohort, finished or in progress."""
    from dropsignal.plans import forest, scoring, sequence_model

    forest_dir = forest.run_forest(spark, data_dir).run_dir
    sequence_dir = sequence_model.run_sequence_model(spark, data_dir).run_dir
    path = f"{new_run_dir(spark, 'scores')}/scores"
    scoring.score_enrolments(spark, read_tables(spark, data_dir), forest_dir, sequence_dir).write.parquet(path)
    return spark.read.parquet(path)


# ---- trust checks ------------------------------------------------------------------

def registration_withdrawal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: scored enrolments already unregistered before the snapshot day."""
    from dropsignal.plans import monitoring

    (si, reg) = _t(spark, data_dir, "student_info", "student_registration")
    return monitoring.registration_withdrawal_check(si, reg, SNAPSHOT_DAY)


def cohort_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the cohorts' distributions of every forest feature."""
    from dropsignal.plans import monitoring

    si, snap = _snapshot_and_info(spark, data_dir)
    feats = prepare.ForestFeatures(prepare.fit_levels(si))
    path = f"{new_run_dir(spark, 'cohort_drift')}/value_counts"
    monitoring.feature_value_counts(snap, feats).write.parquet(path)
    return monitoring.cohort_drift(spark.read.parquet(path), feats.names)


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table of the forest's test-cohort probabilities in ten bins."""
    from dropsignal.plans import forest, monitoring

    return monitoring.calibration_table(forest.run_forest(spark, data_dir).predictions)


def risk_by_presentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest-predicted and actual at-risk rates per test-cohort module presentation."""
    from dropsignal.plans import forest, monitoring

    return monitoring.risk_by_presentation(forest.run_forest(spark, data_dir).predictions)


def forest_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test-cohort module presentation, the twenty enrolments the forest rates most at risk."""
    from dropsignal.plans import forest, monitoring

    return monitoring.watch_list(forest.run_forest(spark, data_dir).predictions)


def sequence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table of the sequence model's test-cohort probabilities in ten bins."""
    from dropsignal.plans import monitoring
    from dropsignal.plans import sequence_model as sm

    return monitoring.calibration_table(sm.predictions(spark, sm.run_sequence_model(spark, data_dir)))


def forest_report_still_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest test metrics over all test rows and without enrolments unregistered before the snapshot day."""
    from dropsignal.plans import forest, monitoring

    (reg,) = _t(spark, data_dir, "student_registration")
    predictions = forest.run_forest(spark, data_dir).predictions
    return monitoring.metrics_still_registered(predictions, reg, SNAPSHOT_DAY)


def _common_test_rows(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Train both models and write their predictions for the enrolments both were tested on."""
    from dropsignal.plans import forest, monitoring
    from dropsignal.plans import sequence_model as sm

    ensure_checkpoint_dir(spark)
    ship_package(spark)
    # One task fits the sequence model; meanwhile the other cores grow the forest.
    with ThreadPool(2) as pool:
        train = inheritable_thread_target(spark)(lambda run_model: run_model(spark, data_dir))
        forest_run, sequence_run = pool.map(train, [forest.run_forest, sm.run_sequence_model])
    # The common rows feed several metric jobs: write them once.
    path = f"{run_dir}/common_test_rows"
    monitoring.common_test_rows(forest_run.predictions, sm.predictions(spark, sequence_run)).write.parquet(path)
    return spark.read.parquet(path)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and sequence model metrics over the same test enrolments, with class agreement."""
    from dropsignal.plans import monitoring

    return monitoring.compare_models(_common_test_rows(spark, data_dir, new_run_dir(spark, "model_comparison")))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% intervals for both models' test metrics and for their differences."""
    from dropsignal.operators import bootstrap

    run_dir = new_run_dir(spark, "metric_intervals")
    common = _common_test_rows(spark, data_dir, run_dir)
    bootstrap.draw_students(common, {"forest": "p_first", "sequence": "p_second"}).write.parquet(f"{run_dir}/drawn")
    return bootstrap.metric_intervals(spark.read.parquet(f"{run_dir}/drawn"), "forest", "sequence")


def fairness_by_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's errors per background, with and without seeing the background."""
    from dropsignal.plans import forest_trials

    run_dir = new_run_dir(spark, "fairness_by_background")
    si, snap = _snapshot_and_info(spark, data_dir)
    return forest_trials.fairness_by_background(spark, si, write_snapshot_features(snap, f"{run_dir}/features"), run_dir)


# ---- sequence preparation ----------------------------------------------------------

def sequence_cohorts_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of both cohorts (unique labelled keys, credits known)."""
    packed = panel_plan.packed_sequences(*_panel_inputs(spark, data_dir))
    return prepare.sequence_cohorts(packed)


def scale_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and scale of each daily channel over all training days."""
    seqs = sequence_cohorts_frame(spark, data_dir)
    stats = prepare.fit_channel_scaler(seqs.where("cohort = 'train'"), SNAPSHOT_DAY + 1)
    return stats.to_frame(spark, "channel")


def sequence_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled channel sequences and labels of both cohorts."""
    seqs = sequence_cohorts_frame(spark, data_dir)
    stats = prepare.fit_channel_scaler(seqs.where("cohort = 'train'"), SNAPSHOT_DAY + 1)
    return prepare.sequence_tensors(seqs, stats)


def first_n_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 500 test enrolments in key order."""
    return prepare.first_n_entities(sequence_cohorts_frame(spark, data_dir).where("cohort = 'test'"), 500)


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of 100 training enrolments."""
    return prepare.background_sample(sequence_cohorts_frame(spark, data_dir).where("cohort = 'train'"), 100)


# ---- sequence model -----------------------------------------------------------------

def sequence_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the recurrent classifier and save its weights; returns the weight table."""
    from dropsignal.plans import sequence_model as sm

    run = sm.run_sequence_model(spark, data_dir)
    return spark.read.parquet(f"{run.run_dir}/weights")


def sequence_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-cohort probabilities and predicted classes of the sequence model."""
    from dropsignal.plans import sequence_model as sm

    return sm.predictions(spark, sm.run_sequence_model(spark, data_dir))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch training and validation loss and quality."""
    from dropsignal.plans import sequence_model as sm

    return sm.training_history(spark, sm.run_sequence_model(spark, data_dir))


def sequence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 2013 sequences, report five metrics on 2014."""
    from dropsignal.plans import sequence_model as sm

    return sm.sequence_report(spark, sm.run_sequence_model(spark, data_dir))


def sequence_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, channel and static-feature attributions of the explained test enrolments."""
    from dropsignal.plans import sequence_model as sm

    return sm.sequence_attributions(spark, sm.run_sequence_model(spark, data_dir))


def static_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static features of the sequence model ranked by mean absolute attribution."""
    from dropsignal.plans import sequence_model as sm

    return sm.static_importance(sequence_attributions(spark, data_dir))


def importance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution per channel and course day."""
    from dropsignal.plans import sequence_model as sm

    return sm.importance_by_day(sequence_attributions(spark, data_dir))


def sequence_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions with written static and by-day importance tables."""
    from dropsignal.plans import sequence_model as sm

    return sm.explain_sequence_model(spark, sm.run_sequence_model(spark, data_dir))


# ---- streams ------------------------------------------------------------------------

def click_stream_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily click totals kept by a streaming job over the click-log files."""
    from dropsignal.streaming import clicks

    out = new_run_dir(spark, "click_stream_daily_clicks")
    clicks.stream_daily_clicks(spark, data_dir, out).awaitTermination()
    return clicks.current_daily_clicks(spark, out)


def click_stream_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early activity per enrolment kept by a streaming job over the click-log files."""
    from dropsignal.streaming import clicks

    out = new_run_dir(spark, "click_stream_activity_features")
    clicks.stream_activity_features(spark, data_dir, out).awaitTermination()
    return clicks.current_activity_features(spark, out)


def silent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of a week or more without a click, kept by a streaming job over the click log."""
    from dropsignal.streaming import clicks

    enrolments = engagement.enrolment_days(*_t(spark, data_dir, "student_registration", "courses"))
    out = new_run_dir(spark, "silent_spells")
    clicks.stream_silent_spells(spark, data_dir, enrolments, out).awaitTermination()
    return clicks.current_silent_spells(spark, enrolments, out)


def submission_stream_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean scores kept by a streaming job over the submission files."""
    from dropsignal.streaming import clicks

    out = new_run_dir(spark, "submission_stream_daily_scores")
    (a,) = _t(spark, data_dir, "assessments")
    for q in clicks.stream_daily_scores(spark, data_dir, a, out):
        q.awaitTermination()
    return clicks.current_daily_scores(spark, out)


# ---- engagement -----------------------------------------------------------------------

def dropout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students registered, leaving and retained, per presentation and day."""
    return engagement.dropout_curve(*_t(spark, data_dir, "student_registration"))


def page_use_and_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of each course page and their outcome beside the one their activity suggests."""
    return engagement.page_use_and_outcome(*_t(spark, data_dir, "student_info", "student_vle"))


# ---- CSV sources ----------------------------------------------------------------------

def csv_scan_skip_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click rows parsed from the raw export lines, over-long lines skipped."""
    from dropsignal.sources import csv

    (lines,) = _t(spark, data_dir, "click_export_lines")
    return csv.csv_scan_skip_bad(lines)


def click_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: data lines, skipped lines, loaded rows and click sum; writes
    the typed click table and the skipped lines."""
    from dropsignal.sources import csv

    (lines,) = _t(spark, data_dir, "click_export_lines")
    return csv.click_export_ingest(lines, new_run_dir(spark, "click_export_ingest"))
