"""Reference SQL kept beside the jobs it states.

Each ``.sql`` file next to a module states, in portable SQL over the raw tables
(registered as views under their table names), what one job returns. The test
suite runs the SQL with an embedded SQL engine and compares it with the job.
"""

from __future__ import annotations

from importlib import resources

# Job name -> module folder holding its ``<name>.sql``.
_SQL_HOME = {
    "snapshot_features": "dropsignal.plans",
    "daily_panel": "dropsignal.plans",
    "build_sequences": "dropsignal.plans",
    "entity_day_grid": "dropsignal.plans",
    "join_daily_channels": "dropsignal.plans",
    "first_per_entity": "dropsignal.plans",
    "flatten_sequence": "dropsignal.plans",
    "dataset_shape": "dropsignal.plans",
    "cohort_split": "dropsignal.plans",
    "registration_withdrawal_check": "dropsignal.plans",
    "snapshot_input_account": "dropsignal.plans",
    "activity_features": "dropsignal.operators",
    "assessment_features": "dropsignal.operators",
    "daily_clicks": "dropsignal.operators",
    "daily_scores": "dropsignal.operators",
    "derive_label": "dropsignal.operators",
    "coerce_numeric": "dropsignal.operators",
    "join_assessment_info": "dropsignal.operators",
    "early_submissions": "dropsignal.operators",
    "deadline_known_submissions": "dropsignal.operators",
    "drop_incomplete_rows": "dropsignal.operators",
    "enrolment_key_check": "dropsignal.operators",
    "one_hot": "dropsignal.operators",
    "class_balance": "dropsignal.operators",
    "balanced_weights": "dropsignal.operators",
    "standard_scale": "dropsignal.operators",
    "scale_sequences": "dropsignal.operators",
    "first_n_entities": "dropsignal.operators",
    "background_sample": "dropsignal.operators",
    "scaled_feature_rows": "dropsignal.operators",
    "sequence_tensors": "dropsignal.operators",
    "daily_clicks_any_day": "dropsignal.streaming",
    "silent_spells": "dropsignal.streaming",
    "dropout_curve": "dropsignal.plans",
    "page_use_and_outcome": "dropsignal.plans",
}


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    package = _SQL_HOME[name]
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(_SQL_HOME)
