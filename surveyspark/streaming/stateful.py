"""Counts kept current while deliveries stream in, corrected for re-sent interviews.

Each micro-batch adds two partitions named by its batch id: to `versions/`, what it delivered
of each interview, and to `deltas/`, by how much it changes the counts. The changes come from
joining the batch with the earlier versions of its own interviews. A batch that is replayed
after a stop sees the same earlier batches and overwrites its own partitions, so nothing
is lost or counted twice. Readers sum the deltas.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveyspark.codebook import DEMOGRAPHICS, OUTCOME
from surveyspark.operators.cleaning import (
    RESPONSE_COLUMNS,
    clean_labels,
    known_wave_rows,
    latest_versions,
    row_json,
)
from surveyspark.operators.weighting import stack_categories
from surveyspark.streaming.ingest import delivery_stream

INTERVIEW = ["wave_id", "panel_source", "response_id"]


def _keep(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write `df` as the partition of one batch, in place of an earlier attempt, and read it back."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/batch_id={batch_id}")


def _earlier(current: DataFrame, path: str, batch_id: int) -> DataFrame:
    """What earlier batches delivered of the interviews in `current`."""
    stored = current.sparkSession.read.schema(f"{_ddl(current)}, batch_id bigint").parquet(path)
    stored = stored.where(F.col("batch_id") < batch_id).select(current.columns)
    return stored.join(current.select("response_id").distinct(), "response_id", "left_semi").select(current.columns)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


# Tallies --------------------------------------------------------------------------------
def update_tallies(batch: DataFrame, waves: DataFrame, out_path: str, batch_id: int) -> None:
    """Add a batch's count changes: newer versions of interviews count, those they replace are retracted."""
    columns = ["response_id", "received_at", "wave_id", *DEMOGRAPHICS, OUTCOME]
    newest = clean_labels(latest_versions(known_wave_rows(batch, waves))).select(columns)
    newest = _keep(newest, f"{out_path}/versions", batch_id)
    before = latest_versions(_earlier(newest, f"{out_path}/versions", batch_id))
    times = before.select("response_id", F.col("received_at").alias("_before"))
    newer = newest.join(times, "response_id", "left").where("_before is null or received_at > _before")
    replaced = before.join(newer.select("response_id"), "response_id", "left_semi")
    changes = newer.select(*columns, F.lit(1).alias("sign")).unionByName(
        replaced.select(*columns, F.lit(-1).alias("sign"))
    )
    levels = stack_categories(changes, DEMOGRAPHICS, ["wave_id", OUTCOME, "sign"]).where("category is not null")
    deltas = levels.groupBy("wave_id", "variable", "category").agg(
        F.sum("sign").alias("n"),
        F.sum(F.when(F.col(OUTCOME) == 1, F.col("sign")).otherwise(0)).alias("supporters"),
    )
    _keep(deltas, f"{out_path}/deltas", batch_id)


def read_wave_tallies(spark: SparkSession, out_path: str) -> DataFrame:
    """Current tallies: the sum of all deltas, levels with no interviews left dropped."""
    deltas = spark.read.parquet(f"{out_path}/deltas")
    return deltas.groupBy("wave_id", "variable", "category").agg(
        F.sum("n").alias("n"), F.sum("supporters").alias("supporters")
    ).where("n > 0")


# Delivery monitor -----------------------------------------------------------------------
def row_content_hash(columns: list[str]) -> F.Column:
    """A hash of a whole row in which NULL equals NULL and NaN equals NaN.

    The row is first rendered as JSON with named fields (NULL fields omitted),
    so values can never shift between columns.
    """
    return F.sha2(row_json(columns), 256)


def update_monitor(batch: DataFrame, waves: DataFrame, out_path: str, batch_id: int) -> None:
    """Add a batch's deliveries per wave and source, told apart from what came before."""
    hashed = batch.select(*INTERVIEW, "received_at", row_content_hash(list(RESPONSE_COLUMNS)).alias("row_hash"))
    version = [*INTERVIEW, "received_at", "row_hash"]
    delivered = _keep(hashed.groupBy(version).agg(F.count(F.lit(1)).alias("copies")), f"{out_path}/versions", batch_id)
    earlier = _earlier(delivered, f"{out_path}/versions", batch_id).withColumn("copies", F.lit(0))
    versions = delivered.unionByName(earlier).groupBy(version).agg(
        F.sum("copies").alias("copies"), F.min("copies").alias("least")
    )
    old, new = F.col("least") == 0, F.col("copies") > 0
    received = F.col("received_at")
    interviews = versions.join(waves.select("wave_id", "field_end"), "wave_id", "left").groupBy(INTERVIEW).agg(
        F.sum("copies").alias("rows"),
        F.count_if(~old).alias("distinct_rows"),
        F.max(old).alias("known"),
        (F.min(received) < F.max(received)).alias("corrected"),
        F.coalesce(F.min(F.when(old, received)) < F.max(F.when(old, received)), F.lit(False)).alias("was_corrected"),
        F.sum((received >= F.col("field_end")).cast("bigint") * F.col("copies")).alias("late_rows"),
        F.min(F.when(new, received)).alias("first_received"),
        F.max(F.when(new, received)).alias("last_received"),
    )
    deltas = interviews.where("rows > 0").groupBy("wave_id", "panel_source").agg(
        F.sum("rows").alias("rows"),
        F.count_if(~F.col("known")).alias("interviews"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("exact_copies"),
        F.count_if(F.col("corrected") & ~F.col("was_corrected")).alias("corrected"),
        F.sum("late_rows").alias("late_rows"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    _keep(deltas, f"{out_path}/deltas", batch_id)


def read_delivery_monitor(spark: SparkSession, out_path: str) -> DataFrame:
    """Deliveries so far per wave and panel source."""
    deltas = spark.read.parquet(f"{out_path}/deltas")
    counts = ("rows", "interviews", "exact_copies", "corrected", "late_rows")
    return deltas.groupBy("wave_id", "panel_source").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


# Streams ----------------------------------------------------------------------------------
def _run(update: Callable, deliveries: DataFrame, waves: DataFrame, out_path: str, checkpoint_dir: str,
         available_now: bool) -> StreamingQuery:
    writer = deliveries.writeStream.foreachBatch(lambda batch, number: update(batch, waves, out_path, number))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_wave_tallies(spark: SparkSession, source_dir: str, waves: DataFrame, out_path: str, checkpoint_dir: str,
                     max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the tallies under `out_path` current."""
    deliveries = delivery_stream(spark, source_dir, max_files_per_trigger)
    return _run(update_tallies, deliveries, waves, out_path, checkpoint_dir, available_now)


def run_delivery_monitor(spark: SparkSession, source_dir: str, waves: DataFrame, out_path: str,
                         checkpoint_dir: str, max_files_per_trigger: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the delivery counts under `out_path` current."""
    deliveries = delivery_stream(spark, source_dir, max_files_per_trigger)
    return _run(update_monitor, deliveries, waves, out_path, checkpoint_dir, available_now)
