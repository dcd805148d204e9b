"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC timestamps and adaptive execution (skew joins,
# partition coalescing). They are applied to a session the caller already owns.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(app: str = "surveyspark", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session for development and tests (Spark UI off)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    When the session names none, a new folder under /tmp of the default file
    system (fs.defaultFS) is registered, so every executor sees the same files
    and later calls in the session share it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        path = sc._jvm.org.apache.hadoop.fs.Path(f"/tmp/surveyspark-{uuid.uuid4().hex[:12]}")
        file_system = path.getFileSystem(sc._jsc.hadoopConfiguration())
        sc.setCheckpointDir(file_system.makeQualified(path).toString())
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def save_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once to the shared folder and return it as read back.

    Cuts the lineage: later steps re-read files after losing an executor, and
    their plans see the table's real size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
