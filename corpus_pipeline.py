"""From raw documents to a training mix: quality filter, exact and near deduplication, decontamination, mixing.

Every stage takes the documents that the stage before it kept. All but the last
return documents with their own columns; the last adds how often the mix takes
each one (``copies``) and the sizes behind that number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from equiframe.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from equiframe.session import materialize
from equiframe.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from all labels, rejects."""
    return quality.keep_good(docs, read_table(spark, root, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word runs."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source to its target weight; documents that the mix leaves out have 0 copies and are dropped."""
    return mixing.mix_sources(docs).where("copies > 0")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality filter", filter_quality),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written to the shared folder before the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
