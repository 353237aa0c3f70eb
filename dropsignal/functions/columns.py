"""Column expressions shared by the jobs. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropsignal.keys import AT_RISK_RESULTS, NOT_AT_RISK_RESULTS, TEST_YEAR, TRAIN_YEAR

# A decimal number after trimming spaces: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer after trimming spaces: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at_risk_label(final_result: str | Column = "final_result") -> Column:
    """1 for an exact 'Withdrawn' or 'Fail', 0 for 'Pass' or 'Distinction', else null."""
    c = _col(final_result)
    return (
        F.when(c.isin(*AT_RISK_RESULTS), F.lit(1))
        .when(c.isin(*NOT_AT_RISK_RESULTS), F.lit(0))
        .otherwise(F.lit(None))
        .cast("int")
    )


def numeric_text(text: str | Column) -> Column:
    """Text to double when it is a plain decimal number after trimming spaces; else null.

    A pattern guard comes first because a bare cast also accepts forms such as
    'NaN', '1d' or '5f', which are not numbers in the source data.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def integer_text(text: str | Column, to: str = "bigint") -> Column:
    """Text to an integer type when it is a plain integer after trimming; else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(to))


def cohort(code_presentation: str | Column = "code_presentation", train_year: str = TRAIN_YEAR, test_year: str = TEST_YEAR) -> Column:
    """'train' for presentations of the training year, 'test' for the test year, else null."""
    c = _col(code_presentation)
    return F.when(c.contains(train_year), F.lit("train")).when(c.contains(test_year), F.lit("test"))


def predicted_class(p: str | Column = "p", threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above the threshold; exactly the threshold is 0."""
    return (_col(p) > F.lit(threshold)).cast("int")


def zero_if_null(c: str | Column, dtype: str | None = None) -> Column:
    out = F.coalesce(_col(c), F.lit(0))
    return out.cast(dtype) if dtype else out
