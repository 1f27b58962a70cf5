"""Streaming jobs over a data folder; state and checkpoints live under the
shared checkpoint folder, one stable location per data folder and job, so a
second run resumes from the checkpoint instead of starting over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equiframe.plans.news import _tag
from equiframe.session import work_path
from equiframe.sources.tables import HEADLINES, LEXICON, PAGES, SCREENER, read_table, table_path
from equiframe.streaming import feeds


def _locations(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = work_path(spark, "streams", _tag(root), name)
    return f"{base}/state", f"{base}/checkpoint"


def streaming_market_news_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each market-news URL once, at its earliest load date."""
    table, ckpt = _locations(spark, root, "market_news_first_seen")
    return feeds.market_news_first_seen(spark, table_path(root, HEADLINES), table, ckpt)


def streaming_latest_ticker_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest screener state per ticker as exports stream in."""
    table, ckpt = _locations(spark, root, "latest_ticker_state")
    return feeds.latest_ticker_state(spark, table_path(root, SCREENER), table, ckpt)


def streaming_news_counts_by_posting_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct market-news articles per posting day and category."""
    table, ckpt = _locations(spark, root, "news_counts_by_posting_day")
    return feeds.news_counts_by_posting_day(spark, table_path(root, HEADLINES), table, ckpt)


def streaming_late_page_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each market-news URL with the score of its page, if one was fetched within seven days."""
    table, ckpt = _locations(spark, root, "late_page_scores")
    return feeds.late_page_scores(spark, table_path(root, HEADLINES), table_path(root, PAGES), read_table(spark, root, LEXICON), table, ckpt)
