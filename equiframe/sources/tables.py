"""Reading the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCREENER = "screener_snapshots"
HEADLINES = "market_headlines"
PAGES = "article_pages"
PUBLISHERS = "publisher_domains"
LEXICON = "sentiment_lexicon"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def broadcast_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a lookup for broadcast after proving it is small.

    The row count is checked first; a lookup that grew past ``max_rows`` is
    left to the planner (adaptive execution still broadcasts it if its real
    size allows, otherwise it is shuffled).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
