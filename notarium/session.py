"""Session settings and shared-storage helpers.

Every job in this package is a plain DataFrame program; the only session state it relies on is the
checkpoint directory, which must be a folder all executors share (HDFS, object store, NFS). It is used
to cut lineage after the expensive decode step and as the root of streaming checkpoints and staged
outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins at runtime (broadcasting a side
# only when its measured size is under the threshold) and splits skewed join partitions: one
# consolidated note can hold a large share of all words.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.maxPlanStringLength": "200000",
}


def build_session(master: str = "local[*]", app_name: str = "notarium", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings, overridable by ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for staged output of one run."""
    return f"{checkpoint_root(spark)}/notarium/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The plan runs once (an eager ``checkpoint()`` runs it once to count and again to save), the read
    prunes columns, and a lost executor re-reads the table instead of recomputing its lineage.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
