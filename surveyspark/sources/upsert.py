"""A keyed table of change files: each batch adds its own rows, and reading keeps the latest version of each key.

The table is a folder of parts. A batch is written as one part and touches no other. Once `FAN_IN` parts
of a level have gathered, they are merged into one part of the next level, so that a row is
rewritten once per level and a reader never meets many parts. A merged part names those that it
replaces. Reading a replaced part again would change nothing, as the latest version wins anyway, so
a write or merge that breaks off can simply be repeated, and parts can be read while others are written.
Replaced parts stay in the folder; `replaced_parts` lists them for whoever cleans up.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surveyspark.operators.cleaning import latest_versions
from surveyspark.sources.versions import listed, mark_complete

FAN_IN = 8


def _parts(spark: SparkSession, table_path: str) -> tuple[set[str], set[str]]:
    """Complete parts, and those among them that a merged part replaces."""
    complete = {
        name for name in listed(spark, f"{table_path}/part-*")
        if listed(spark, f"{table_path}/{name}/_SUCCESS")
    }
    merged = [f"{table_path}/{name}/replaces" for name in complete if not name.startswith("part-0-")]
    replaced = {row[0] for row in spark.read.schema("name string").text(merged).collect()} if merged else set()
    return complete, complete & replaced


def _rows_of(table_path: str, names: set[str] | list[str]) -> list[str]:
    """Folders with the rows of parts; a merged part also holds the names that it replaces."""
    return [f"{table_path}/{n}" + ("" if n.startswith("part-0-") else "/rows") for n in sorted(names)]


def replaced_parts(spark: SparkSession, table_path: str) -> list[str]:
    """Parts that readers no longer need."""
    return sorted(_parts(spark, table_path)[1])


def upsert_latest(
    batch: DataFrame, table_path: str, batch_name: str, key: str = "response_id", version: str = "received_at"
) -> None:
    """Add `batch` to the table at `table_path`; per key the latest `version` counts.

    `batch_name` (letters, digits, - and _) tells the batch from all others of the table, so that one
    that comes again, even after later ones, changes nothing.
    """
    if not re.fullmatch(r"[\w-]+", batch_name):
        raise ValueError(f"not a batch name: {batch_name!r}")
    spark = batch.sparkSession
    part = f"part-0-{batch_name}"
    if listed(spark, f"{table_path}/{part}/_SUCCESS"):
        return
    latest_versions(batch, key, version).write.mode("overwrite").parquet(f"{table_path}/{part}")
    _merge_levels(spark, table_path, batch.schema, key, version)


def _merge_levels(spark: SparkSession, table_path: str, schema: StructType, key: str, version: str) -> None:
    level = 0
    while True:
        complete, replaced = _parts(spark, table_path)
        gathered = sorted(name for name in complete - replaced if name.startswith(f"part-{level}-"))
        if len(gathered) < FAN_IN:
            return
        merged = f"{table_path}/part-{level + 1}-{gathered[0].split('-', 2)[2]}"
        rows = spark.read.schema(schema).parquet(*_rows_of(table_path, gathered))
        names = spark.createDataFrame([(name,) for name in gathered], "name string")
        latest_versions(rows, key, version).write.mode("overwrite").parquet(f"{merged}/rows")
        names.coalesce(1).write.mode("overwrite").text(f"{merged}/replaces")
        mark_complete(spark, merged)
        level += 1


def read_latest(
    spark: SparkSession, table_path: str, schema: StructType | str, key: str = "response_id", version: str = "received_at"
) -> DataFrame:
    """The latest version of each key. A table without any batch has no rows."""
    complete, replaced = _parts(spark, table_path)
    live = _rows_of(table_path, complete - replaced)
    if not live:
        return spark.createDataFrame([], schema)
    return latest_versions(spark.read.schema(schema).parquet(*live), key, version)
