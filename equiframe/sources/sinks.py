"""Table writes: keyed merges that rewrite only touched partitions, and
versioned tables whose newest committed version is the current state.

These assume one writer per table. A merge first stages the merged rows of the
touched partitions, then overwrites exactly those partitions from the staged
copy, so a job never overwrites files it is still reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def high_water_mark(spark: SparkSession, path: str, col: str = "audit_loaded_at",
                    empty: int = 19700101) -> int:
    """Greatest stored load key, or ``empty`` for a missing or empty table."""
    target = read_or_none(spark, path)
    if target is None:
        return empty
    value = target.agg(F.max(col)).first()[0]
    return int(value) if value is not None else empty


def merge_upsert(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                 partition_col: str = "audit_loaded_at", touched: Sequence | None = None) -> None:
    """Replace stored rows whose key matches a batch row and insert the rest.

    Only the partitions present in the batch are read and rewritten. The batch
    must contain ``partition_col``; the key should include it. ``touched`` may
    name the batch's partition values when the caller knows them; otherwise
    the batch is staged once and its partition values are read back. Partitions not yet stored are written straight in;
    a stored one is merged into a staged copy first, so the write never
    overwrites files it is still reading.
    """
    base = path.rstrip("/")
    if touched is None:
        # Stage the batch once: its partition values then come from a cheap
        # read of the staged files instead of a second run of its plan, and
        # the merge below starts from written data (lineage cut).
        staged_batch = f"{base}_staging/{uuid.uuid4().hex}-batch"
        batch.write.mode("overwrite").parquet(staged_batch)
        batch = spark.read.parquet(staged_batch)
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not touched:
        return
    stored = [v for v in touched if path_exists(spark, f"{base}/{partition_col}={v}")]
    existing = read_or_none(spark, path) if stored else None
    if len(touched) > 1:
        # Rows of one date go to few tasks, so each date gets few files.
        batch = batch.hint("rebalance", partition_col)
    if existing is None:
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(partition_col).parquet(path)
        return
    current = existing.filter(F.col(partition_col).isin(touched))
    merged = current.join(batch.select(*keys), list(keys), "left_anti") \
        .unionByName(batch.select(*existing.columns))
    staging = f"{base}_staging/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    staged = spark.read.parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(partition_col).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` (reruns replace their dates).

    Rows of one partition meet in few tasks first, so each gets few files; large ones are split.
    """
    df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(partition_col).parquet(path)


class VersionedTable:
    """A table stored as numbered versions; the newest committed one is current.

    A version is committed when its folder holds a ``_SUCCESS`` marker, so an
    interrupted write is ignored and simply written again. The committed
    versions are listed once when the table is opened and then tracked as
    this (single) writer adds versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._versions = self._list_committed()

    def _list_committed(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self, below: int | None = None) -> int | None:
        versions = [v for v in self._versions if below is None or v < below]
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        if version not in self._versions:
            self._versions = sorted([*self._versions, version])
