"""From raw interview deliveries to the clean response table.

Deliveries arrive with copies, re-sent corrections, label spelling drift and
rows of waves the study does not know. Cleaning keeps one current row per
interview, maps labels onto the codebook and sets unknown waves aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.codebook import LABELS
from surveyspark.functions.columns import clean_label, nan_to_null
from surveyspark.sources.tables import RESPONSES_SCHEMA

RESPONSE_COLUMNS = tuple(f.name for f in RESPONSES_SCHEMA.fields)
QUARANTINE_REASON = "unknown_wave"


def clean_labels(df: DataFrame) -> DataFrame:
    """Codebook spelling for every label column, NaN benchmark as NULL."""
    out = {
        name: clean_label(name, labels, dash_fix=(name == "income"))
        for name, labels in LABELS.items()
    }
    out["support_prob"] = nan_to_null("support_prob")
    return df.withColumns(out)


def known_wave_rows(responses: DataFrame, waves: DataFrame) -> DataFrame:
    """Rows whose wave is listed in `waves` (a semi join; waves is a small dimension)."""
    return responses.join(waves.select("wave_id"), "wave_id", "left_semi")


def unknown_wave_rows(responses: DataFrame, waves: DataFrame) -> DataFrame:
    """Rows whose wave is absent from `waves` (NULL waves included)."""
    return responses.join(waves.select("wave_id"), "wave_id", "left_anti")


def latest_versions(df: DataFrame, key: str = "response_id", version: str = "received_at") -> DataFrame:
    """One row per key: the row with the latest `version`.

    Copies that share the latest version are identical deliveries, so any of
    them is the answer. Written as row_number() = 1, the plan gets a
    per-partition top-1 before the shuffle (a hot key sends one row per map
    task), and columns no later step reads are pruned from the scan.
    """
    latest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        df.withColumn("_version_rank", F.row_number().over(latest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def ingest_responses(responses: DataFrame, waves: DataFrame) -> DataFrame:
    """The clean response table: known waves, one current row per interview, codebook labels."""
    known = known_wave_rows(responses.select(*RESPONSE_COLUMNS), waves)
    return clean_labels(latest_versions(known)).select(*RESPONSE_COLUMNS)


def ingest_report(responses: DataFrame, waves: DataFrame) -> DataFrame:
    """One row of counts: rows read, kept, collapsed into a newer copy, and quarantined."""
    flagged = responses.join(
        waves.select("wave_id", F.lit(True).alias("_known")), "wave_id", "left"
    )
    known = flagged.where(F.col("_known"))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("_known").isNull()).alias("rows_quarantined"),
    )
    kept = known.agg(F.count_distinct("response_id").alias("rows_kept"))
    return counts.crossJoin(kept).select(
        "rows_read",
        "rows_kept",
        (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_kept")).alias("rows_collapsed"),
        "rows_quarantined",
    )


def quarantine_report(responses: DataFrame, waves: DataFrame) -> DataFrame:
    """Interviews with rows of an unknown wave: that wave, the rows, and the reason."""
    return (
        unknown_wave_rows(responses, waves)
        .groupBy("response_id")
        .agg(F.max("wave_id").alias("wave_id"), F.count(F.lit(1)).alias("copies"))
        .select("response_id", "wave_id", "copies", F.lit(QUARANTINE_REASON).alias("reason"))
    )


def quarantined_rows(responses: DataFrame, waves: DataFrame) -> DataFrame:
    """The raw rows cleaning sets aside, each with its reason."""
    return unknown_wave_rows(responses, waves).withColumn("reason", F.lit(QUARANTINE_REASON))


def row_json(columns: list[str]) -> F.Column:
    """A row as JSON with named fields and timestamps to the microsecond."""
    return F.to_json(F.struct(*columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def _content_hash(df: DataFrame, exclude: tuple[str, ...]) -> tuple:
    """Two independent hashes of a row rendered as JSON with named fields.

    Naming the fields keeps a value from matching the same value in a
    neighbouring column when NULLs differ; NaN renders as NaN.
    """
    text = row_json([c for c in df.columns if c not in exclude])
    return F.xxhash64(text), F.hash(text)


def duplicate_deliveries(responses: DataFrame) -> DataFrame:
    """Interviews delivered more than once: copies, versions and whether content changed.

    Content is compared through two independent hashes of every column but
    received_at (NULL equals NULL and NaN equals NaN), so the check is a
    fixed-width aggregate that combines map-side.
    """
    h64, h32 = _content_hash(responses, ("received_at",))
    return (
        responses.withColumns({"_h64": h64, "_h32": h32})
        .groupBy("response_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("received_at").alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            ((F.min("_h64") != F.max("_h64")) | (F.min("_h32") != F.max("_h32"))).alias("changed"),
        )
        .where(F.col("copies") >= 2)
    )


def label_variants(responses: DataFrame) -> DataFrame:
    """Raw label spellings that are not exactly a codebook label, what they clean to, and counts."""
    pairs = ", ".join(f"'{name}', `{name}`" for name in LABELS)
    long = responses.select(
        F.expr(f"stack({len(LABELS)}, {pairs}) as (variable, raw_value)")
    ).where(F.col("raw_value").isNotNull())
    exact = F.lit(False)
    canonical = F.lit(None).cast("string")
    for name, labels in LABELS.items():
        is_var = F.col("variable") == F.lit(name)
        exact = F.when(is_var, F.col("raw_value").isin(*labels)).otherwise(exact)
        canonical = F.when(
            is_var, clean_label("raw_value", labels, dash_fix=(name == "income"))
        ).otherwise(canonical)
    counted = long.groupBy("variable", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(~exact).select("variable", "raw_value", canonical.alias("canonical"), "rows")


def late_arrivals(clean: DataFrame, waves: DataFrame) -> DataFrame:
    """Per wave: interviews, those received at or after the field period closed, and the worst delay."""
    joined = clean.select("wave_id", "received_at").join(
        waves.select("wave_id", "field_end"), "wave_id"
    )
    is_late = F.col("received_at") >= F.col("field_end")
    delay_hours = (F.unix_micros("received_at") - F.unix_micros("field_end")) / F.lit(3.6e9)
    return (
        joined.groupBy("wave_id")
        .agg(
            F.count(F.lit(1)).alias("interviews"),
            F.count_if(is_late).alias("late"),
            F.max(F.when(is_late, delay_hours)).alias("max_delay_hours"),
        )
        .select(
            "wave_id",
            "interviews",
            "late",
            (F.col("late") / F.col("interviews")).alias("late_share"),
            "max_delay_hours",
        )
    )
