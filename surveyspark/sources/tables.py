"""Declared schemas of the survey tables and readers that apply them.

Every table is read with an explicit schema, so a delivery whose types drift
fails at the scan instead of silently changing meaning downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("wave_id", T.LongType()),
        T.StructField("panel_source", T.StringType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("educ", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("income", T.StringType()),
        T.StructField("q1_policy_likert", T.StringType()),
        T.StructField("q1_support_binary", T.IntegerType()),
        T.StructField("q2_worry", T.StringType()),
        T.StructField("q3_financial_stress", T.IntegerType()),
        T.StructField("q4_econ_confidence", T.IntegerType()),
        T.StructField("support_prob", T.DoubleType()),
        T.StructField("comment", T.StringType()),
    ]
)

FRAME_UNITS_SCHEMA = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("listing_key", T.StringType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("educ", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("income", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("urbanicity", T.StringType()),
        T.StructField("adult_pop", T.LongType()),
    ]
)

WAVES_SCHEMA = T.StructType(
    [
        T.StructField("wave_id", T.LongType()),
        T.StructField("wave_label", T.StringType()),
        T.StructField("field_start", T.TimestampType()),
        T.StructField("field_end", T.TimestampType()),
        T.StructField("target_moe", T.DoubleType()),
    ]
)

MARGINS_SCHEMA = T.StructType(
    [
        T.StructField("target_set", T.StringType()),
        T.StructField("var_order", T.IntegerType()),
        T.StructField("variable", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("share", T.DoubleType()),
    ]
)

SELECTION_FACTORS_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("factor", T.DoubleType()),
    ]
)

COEFFICIENTS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("coef", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "responses": RESPONSES_SCHEMA,
    "frame_units": FRAME_UNITS_SCHEMA,
    "areas": AREAS_SCHEMA,
    "waves": WAVES_SCHEMA,
    "margins": MARGINS_SCHEMA,
    "selection_factors": SELECTION_FACTORS_SCHEMA,
    "coefficients": COEFFICIENTS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan `<tables_dir>/<name>.parquet` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(tables_dir, f"{name}.parquet"))


class Tables:
    """Lazy accessors for the survey tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
