"""Jobs that follow people rather than interviews: repeated interviews in a wave, and answers from wave to wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.codebook import OUTCOME
from surveyspark.plans.study import WAVE, Study

COMPARED = ("age", "gender", "educ", "region", "income")


def repeat_respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People interviewed more than once in a wave, with how many of their answers conflict."""
    known = {c: F.col(c) for c in COMPARED} | {OUTCOME: F.when(F.col(OUTCOME).isin(0, 1), F.col(OUTCOME))}
    conflicts = sum((F.coalesce(F.min(c) != F.max(c), F.lit(False)).cast("int") for c in known.values()), F.lit(0))
    clean = Study(spark, tables_dir).clean.where(F.col("unit_id").isNotNull())
    people = clean.groupBy(*WAVE, "unit_id").agg(
        F.count("response_id").alias("interviews"),
        F.size(F.collect_set("panel_source")).cast("bigint").alias("sources"),
        F.min("completed_at").alias("first_completed"),
        F.max("completed_at").alias("last_completed"),
        conflicts.alias("conflicts"),
    )
    return people.where("interviews > 1")


def support_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How people interviewed in two successive waves answered in each, counted and weighted by the later wave."""
    study = Study(spark, tables_dir)
    answered = study.weighted.where(F.col("unit_id").isNotNull() & F.col(OUTCOME).isin(0, 1))
    last = F.max(F.struct("completed_at", "response_id", OUTCOME, "weight")).alias("last")
    people = answered.groupBy(*WAVE, "unit_id").agg(last).select(
        *WAVE, "unit_id", F.col(f"last.{OUTCOME}").alias("answer"), F.col("last.weight").alias("weight")
    )
    # One row per wave of the study.
    pairs = study.clean.select(*WAVE).distinct().withColumn("previous_wave_id", F.lag("wave_id").over(Window.orderBy("wave_id")))
    pairs = pairs.where(F.col("previous_wave_id").isNotNull())
    earlier = people.select(F.col("wave_id").alias("previous_wave_id"), "unit_id", F.col("answer").alias("previous_answer"))
    both = people.join(pairs, WAVE).join(earlier, ["previous_wave_id", "unit_id"])
    keys = [*WAVE, "previous_answer", "answer"]
    counts = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("persons"), F.sum("weight").alias("weight"))
    answers = F.array(F.lit(0), F.lit(1))
    grid = pairs.withColumn("previous_answer", F.explode(answers)).withColumn("answer", F.explode(answers))
    total = F.sum("weight").over(Window.partitionBy(*WAVE))
    return grid.join(counts, keys, "left").select(
        *WAVE, "previous_wave_id", "previous_answer", "answer",
        F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"),
        (F.when(total.isNotNull(), F.coalesce("weight", F.lit(0.0))) / total).alias("share"),
    )
