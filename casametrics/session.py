"""Session helpers for command-line runs and the shared output folder.

Operators never configure the session they run in; only these helpers do, for
standalone runs. On a cluster, pass the cluster's own session instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app_name: str = "casametrics") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE, UTC, no web UI."""
    partitions = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local-mode session without one gets a
    fresh temporary folder for its Spark context; a cluster session must name one.
    """
    configured = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="casametrics-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return a scan of that copy.

    Used where a plan forks: every consumer then reads these rows instead of
    recomputing the branch, and the cut lineage means a lost executor re-reads
    the stored copy rather than recomputing (possibly differently) upstream.
    One job computes the rows once; each call writes to a new folder.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/casametrics-stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
