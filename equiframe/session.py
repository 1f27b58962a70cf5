"""Session settings and the shared work folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock parsing, adaptive execution for
# runtime join selection, partition coalescing and skewed-partition splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "equiframe",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. The
    library never invents a machine-local folder; callers must configure one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir or call "
            "sparkContext.setCheckpointDir() before running jobs that write tables")
    return root.rstrip("/")


# Session setting that names the state namespace: jobs that keep tables
# (incremental facts, scored news, ratings, stream state) keep them under
# <checkpoint folder>/equiframe/<namespace>/, so separate environments or
# test runs never share state. The default carries the state format version,
# which changes whenever stored state from older code must not be resumed.
NAMESPACE_CONF = "equiframe.state.namespace"
DEFAULT_NAMESPACE = "state-v4"


def state_namespace(spark: SparkSession) -> str:
    return spark.conf.get(NAMESPACE_CONF, DEFAULT_NAMESPACE)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, inside the state namespace."""
    return "/".join([checkpoint_root(spark), "equiframe", state_namespace(spark), *parts])


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so runs never collide."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back.

    Used where a plan would otherwise run an expensive subtree twice (an
    aggregate joined back to its own input, a maximum used to filter its own
    input). The written copy also cuts the lineage, so a lost executor
    recomputes from the copy rather than from the raw tables.
    """
    path = new_run_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
