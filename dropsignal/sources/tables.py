"""Typed loading of the course tables.

Each table has an explicit schema. Columns are selected by name and cast to the
declared type, so a file with extra columns or another column order still loads,
and a missing file or column fails the job before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEY = [
    T.StructField("id_student", T.LongType()),
    T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "courses": T.StructType(
        [
            T.StructField("code_module", T.StringType()),
            T.StructField("code_presentation", T.StringType()),
            T.StructField("module_presentation_length", T.IntegerType()),
        ]
    ),
    "assessments": T.StructType(
        [
            T.StructField("id_assessment", T.LongType()),
            T.StructField("code_module", T.StringType()),
            T.StructField("code_presentation", T.StringType()),
            T.StructField("assessment_type", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("weight", T.DoubleType()),
        ]
    ),
    "student_info": T.StructType(
        _KEY
        + [
            T.StructField("gender", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("highest_education", T.StringType()),
            T.StructField("imd_band", T.StringType()),
            T.StructField("age_band", T.StringType()),
            T.StructField("num_of_prev_attempts", T.IntegerType()),
            T.StructField("studied_credits", T.IntegerType()),
            T.StructField("disability", T.StringType()),
            T.StructField("final_result", T.StringType()),
        ]
    ),
    "student_registration": T.StructType(
        _KEY
        + [
            T.StructField("date_registration", T.IntegerType()),
            T.StructField("date_unregistration", T.IntegerType()),
        ]
    ),
    "student_vle": T.StructType(
        _KEY
        + [
            T.StructField("id_site", T.LongType()),
            T.StructField("date", T.IntegerType()),
            T.StructField("sum_click", T.LongType()),
        ]
    ),
    "student_assessment": T.StructType(
        [
            T.StructField("id_assessment", T.LongType()),
            T.StructField("id_student", T.LongType()),
            T.StructField("date_submitted", T.IntegerType()),
            T.StructField("is_banked", T.IntegerType()),
            T.StructField("score", T.StringType()),
        ]
    ),
    "click_export_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("export_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
        ]
    ),
}

# The four tables every modelling flow reads.
MODEL_INPUTS = ["student_info", "student_vle", "assessments", "student_assessment"]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns by name and cast them to its declared types."""
    schema = SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table with its declared schema; a missing file fails at once."""
    path = table_path(data_dir, table)
    # Listing the path here (not at the first action) makes a missing file an
    # immediate error, before any job of the flow writes output.
    return conform(spark.read.parquet(path), table)


def read_tables(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several tables; every one must exist before any is used."""
    names = tables or MODEL_INPUTS
    return {name: read_table(spark, data_dir, name) for name in names}
