"""Keep the clean response table current while deliveries arrive as a stream.

Deliveries are read as a file stream with a declared schema. Each micro-batch
sets unknown waves aside in a quarantine table, cleans the rest and upserts
them into the clean table by response_id (latest received_at wins). Progress
is checkpointed; a batch that was cut off is replayed on restart, and both
the upsert and the quarantine write are idempotent per batch id, so rows are
neither lost nor applied twice.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveyspark.operators.cleaning import (
    RESPONSE_COLUMNS,
    clean_labels,
    known_wave_rows,
    unknown_wave_rows,
)
from surveyspark.sources.tables import RESPONSES_SCHEMA
from surveyspark.sources.upsert import read_latest, upsert_latest


def delivery_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw deliveries as a stream of Parquet files, with the declared response schema."""
    return (
        spark.readStream.schema(RESPONSES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


class CleanTableSink:
    """foreachBatch sink: quarantine, clean and upsert one micro-batch."""

    def __init__(self, waves: DataFrame, table_path: str, quarantine_path: str, series: str):
        self.waves = waves
        self.table_path = table_path
        self.quarantine_path = quarantine_path
        self.series = series

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        merge_deliveries(batch, self.waves, self.table_path, self.quarantine_path, self.series, batch_id)


def merge_deliveries(
    batch: DataFrame,
    waves: DataFrame,
    table_path: str,
    quarantine_path: str,
    series: str,
    batch_id: int,
) -> None:
    """Apply one delivery batch to the clean table; idempotent for a given `series` and `batch_id`.

    `series` is any text that tells the numbered batches from those of other streams into the table.

    Rows of unknown waves go to the quarantine table (partition batch_id,
    overwritten on a repeat). The rest are cleaned and upserted by
    response_id: a stored row is replaced only by a later received_at.
    """
    batch = batch.select(*RESPONSE_COLUMNS).persist()
    try:
        (
            unknown_wave_rows(batch, waves)
            .withColumn("reason", F.lit("unknown_wave"))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(quarantine_path)
        )
        known = clean_labels(known_wave_rows(batch, waves)).select(*RESPONSE_COLUMNS)
        upsert_latest(known, table_path, f"{hashlib.sha1(series.encode()).hexdigest()[:12]}-{batch_id}")
    finally:
        batch.unpersist()


def run_clean_stream(
    spark: SparkSession,
    source_dir: str,
    waves: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that maintains the clean table at `table_path`.

    With `available_now`, it processes every file present and stops; call
    again later (same checkpoint) to pick up new deliveries.
    """
    sink = CleanTableSink(
        waves,
        table_path,
        os.path.join(checkpoint_dir, "quarantine"),
        checkpoint_dir,
    )
    writer = (
        delivery_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "progress"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, RESPONSES_SCHEMA).select(*RESPONSE_COLUMNS)
