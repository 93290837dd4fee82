"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC for all text <-> time conversions, adaptive
# execution (runtime broadcast of small sides, skew-join splitting, partition
# coalescing) and JSON objects whose repeated keys keep the last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to a running session."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints: the cluster's spark.checkpoint.dir, else `fallback`."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    return fallback


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder: the SparkContext's, else the spark.checkpoint.dir setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` and return a DataFrame whose plan starts from the result.

    Multi-pass operators reuse their input in several branches; without a cut,
    each further pass doubles the plan Spark has to analyse and optimise.  With
    a checkpoint folder (the cluster's spark.checkpoint.dir) the rows are
    written there, which survives the loss of executors and keeps the input's
    partitioning.  Without one the rows are persisted (memory, then disk);
    lost blocks are then recomputed from the plan.
    """
    if checkpoint_dir(df.sparkSession):
        # Caching the rows before the eager checkpoint was measured to cost
        # more than it saves for these inputs.
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def local_session(app: str = "millstream", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    if checkpoint_dir(spark) is None:
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="millstream-ckpt-"))
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)
