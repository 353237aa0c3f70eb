"""dropsignal: early-warning analytics for online course dropout, built on Spark.

From enrolment, click-log and assessment tables the package builds point-in-time
features and gap-filled daily sequences, trains and scores a class-balanced random
forest and a recurrent sequence classifier on time-separated cohorts, evaluates
them, and explains their predictions per learner, per feature and per day.

Every step is a Spark job that takes and returns DataFrames; only small fitted
state (category levels, scaler statistics, model parameters) reaches the driver.
"""

from dropsignal.keys import ENROLMENT_KEY, SNAPSHOT_DAY

__all__ = ["ENROLMENT_KEY", "SNAPSHOT_DAY"]
