"""Landing raw exports: header normalization, binding by name, archiving and
partitioned raw tables whose reruns replace their own load dates."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiframe.sources.sinks import replace_partitions

NEWS_COLUMNS = ("title", "source", "date", "url", "category", "load_date")


def normalize_header(name: str) -> str:
    """``%`` → ``pct``, runs of non-word characters → ``_``, outer ``_`` trimmed, lower case."""
    out = name.replace("%", "pct")
    out = re.sub(r"\W+", "_", out)
    return out.strip("_").lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_header(c) for c in df.columns])


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by normalized name, casting each; missing ones are NULL."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def news_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in NEWS_COLUMNS])


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV exports under ``path`` as text, with ``load_date`` from the folder ``load_date=yyyyMMdd`` of each file.

    Values come back exactly: quotes inside quoted values are doubled, a backslash
    is an ordinary character, and blanks, line breaks and words like NA are kept.
    An empty value is NULL. All files need the same header line. Headers keep their spelling, see :func:`normalize_headers`.
    """
    options = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "inferSchema": False, "encoding": "UTF-8", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1, "enforceSchema": False}
    rows = spark.read.options(**options).csv(path)
    return rows.withColumn("load_date", F.col("load_date").cast("string"))


def archive_raw(batch: DataFrame, root: str) -> None:
    """Archive a raw batch, rows and headers as they came, under year/month/day of its load date."""
    names = dict(zip(normalize_headers(batch).columns, batch.columns, strict=True))
    day = F.to_date(batch[names["load_date"]], "yyyyMMdd")
    dated = batch.withColumns({
        "year": F.date_format(day, "yyyy"), "month": F.date_format(day, "MM"),
        "day": F.date_format(day, "dd")})
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("year", "month", "day").parquet(root)


def ingest_news(batch: DataFrame, raw_table: str, archive_root: str | None = None,
                columns: Sequence[str] = NEWS_COLUMNS) -> DataFrame:
    """Land market-news rows: bind by name, archive, write partitioned by load date.

    Identical rows of a repeated export count once. A rerun replaces the
    partitions of its load dates, so landing the same input twice yields the
    same table.
    """
    bound = bind_by_name(normalize_headers(batch), news_schema()).select(*columns)
    distinct = bound.dropDuplicates()
    if archive_root:
        archive_raw(batch, archive_root)
    replace_partitions(distinct, raw_table, "load_date")
    return distinct


def ingest_screener(batch: DataFrame, schema: T.StructType, raw_table: str, archive_root: str | None = None) -> None:
    """Land screener rows: archive the batch as it came, bind by name, write by load date.

    Headers may differ in case, order and punctuation; columns that the export
    lacks are null, and values that do not fit their type too. Repeated rows
    stay, because quality checks count them. A rerun replaces its load dates.
    """
    if archive_root:
        archive_raw(batch, archive_root)
    replace_partitions(bind_by_name(normalize_headers(batch), schema), raw_table, "load_date")
