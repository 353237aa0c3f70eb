"""Names and constants shared by every job."""

# An enrolment: one student on one presentation of one module.
ENROLMENT_KEY = ["id_student", "code_module", "code_presentation"]

# Predictions are made "as of" this course day.
SNAPSHOT_DAY = 90

# Cohorts are separated in time: presentations whose code contains the training
# year train the models, those containing the test year are held out.
TRAIN_YEAR = "2013"
TEST_YEAR = "2014"

# Final results and the at-risk label they map to (exact, case-sensitive text).
AT_RISK_RESULTS = ["Withdrawn", "Fail"]
NOT_AT_RISK_RESULTS = ["Pass", "Distinction"]

# Background columns that are one-hot encoded, in encoding order.
CATEGORY_COLUMNS = ["gender", "region", "highest_education", "imd_band", "age_band", "disability"]

# The five early-activity aggregates of the snapshot features.
EARLY_AGGREGATES = [
    "total_clicks_early",
    "distinct_clicks_early",
    "days_active_early",
    "avg_score_early",
    "num_assess_submitted_early",
]

# The two daily channels of a sequence, in model input order.
CHANNELS = ["daily_clicks", "daily_score_avg"]

# Labels used by confusion matrices and exemplar explanations.
CLASS_NAMES = {0: "Not-at-Risk", 1: "At-Risk"}
