"""News jobs: articles of both feeds, page text, sentiment scoring and links."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.operators import news
from equiframe.operators.headline_tickers import headline_tickers
from equiframe.operators.identity import identity_history
from equiframe.operators.staging import stage_market_news as stage_news_rows
from equiframe.plans.screener import panel, staged_rows
from equiframe.session import materialize, work_path
from equiframe.sources.ingest import ingest_news
from equiframe.sources.sinks import VersionedTable, merge_upsert, read_or_none
from equiframe.sources.tables import HEADLINES, LEXICON, PAGES, PUBLISHERS, read_table

ARTICLE_KEY = list(news.ARTICLE_KEY)
NEWS_FACT_COLUMNS = (
    "sk_news_article", "audit_loaded_at", "desc_news_category", "desc_news_title", "desc_news_source", "dt_news_posting", "desc_news_url",
    "desc_news_related_tickers", *news.SCORE_COLUMNS, "desc_sentiment_score", "rt_sentiment_score_certainty", "audit_fetch_status", "audit_fetched_at")


def _headlines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HEADLINES)


def url_related_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct tickers per headline URL and load date."""
    return news.related_tickers(news.asset_headlines(staged_rows(spark, root)))


def asset_news_articles(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated stock headlines: one per URL and load date, with tickers and publisher."""
    return news.asset_news(staged_rows(spark, root), read_table(spark, root, PUBLISHERS))


def unknown_publisher_check(spark: SparkSession, root: str) -> DataFrame:
    """Stock articles whose domain matches no publisher in the lookup."""
    return news.unknown_publishers(staged_rows(spark, root), read_table(spark, root, PUBLISHERS))


def stage_market_news(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Typed market-news rows: names, parsed posting time, load key and run time (now, unless given)."""
    return stage_news_rows(_headlines(spark, root), None if run_ts is None else F.lit(run_ts))


def market_headline_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers that market and blog headlines name, under the company names valid on the load date."""
    history = materialize(identity_history(panel(spark, root)), "identity-history")
    return headline_tickers(stage_news_rows(_headlines(spark, root)), history)


def market_news_articles(spark: SparkSession, root: str) -> DataFrame:
    """The market feed in the article shape, repeats kept."""
    return news.market_news(_headlines(spark, root))


def news_article_union(spark: SparkSession, root: str) -> DataFrame:
    """All articles of both feeds; a URL in both feeds appears twice."""
    return news.union_news(asset_news_articles(spark, root), market_news_articles(spark, root))


def article_text_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Each article with its crawled page text and fetch status."""
    fetched = news.attach_pages(news_article_union(spark, root), read_table(spark, root, PAGES))
    return fetched.select("sk_news_article", "desc_news_url", "desc_news_category", "audit_loaded_at",
                          "desc_article_text", "audit_fetch_status", "audit_fetched_at")


def ticker_article_links(spark: SparkSession, root: str) -> DataFrame:
    """One row per ticker and successfully fetched stock article."""
    fetched = news.attach_pages(news_article_union(spark, root), read_table(spark, root, PAGES))
    return news.ticker_links(fetched)


def score_news_sentiment_into(spark: SparkSession, root: str, table: str,
                              start: int | None = None, end: int | None = None) -> DataFrame:
    """Score the articles not yet in ``table`` and merge them in; returns the table.

    Only articles without a stored score for (key, load date, category) are
    fetched and scored. The merge rewrites only the touched load dates, so a
    restart after a failure neither loses nor duplicates rows.
    """
    articles = news_article_union(spark, root)
    if start is not None and end is not None:
        articles = articles.filter(F.col("audit_loaded_at").between(start, end))
    stored = read_or_none(spark, table)
    todo = materialize(news.unscored_articles(articles, stored), "unscored-articles")
    if stored is not None and todo.isEmpty():
        return stored
    # Only the pages of unscored articles are parsed, and each once. Their URLs grow with the news, so they are not
    # broadcast; the pages meet them by URL, which also deals the parsing out evenly.
    urls = todo.select(F.col("desc_news_url").alias("url"))
    wanted = read_table(spark, root, PAGES).join(urls.hint("merge"), "url", "left_semi")
    # A page counts for every load date on which an article names it, so its text is scored before it meets them.
    texts = materialize(news.page_texts(wanted), "page-texts")
    scores = news.score_pages(texts, read_table(spark, root, LEXICON))
    scored = news.score_articles(news.attach_texts(todo, texts.hint("merge")), None, scores.hint("merge")).select(*news.SCORED_COLUMNS)
    # The first scores have nothing to be merged with. Their dates are known from the articles, so the scored rows,
    # texts included, are written once instead of being stored aside and read again.
    dates = load_dates(todo) if stored is None else None
    merge_upsert(spark, table, scored, ARTICLE_KEY, touched=dates)
    return spark.read.parquet(table)


def load_dates(rows: DataFrame) -> list[int]:
    """The load keys that occur in ``rows``, in no order: one number per export day."""
    return [row[0] for row in rows.select("audit_loaded_at").distinct().collect()]


def score_news_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Score unscored articles and append them to the scored-article table."""
    table = work_path(spark, "tables", _tag(root), "news_scores")
    return score_news_sentiment_into(spark, root, table)


def news_sentiment_fact(spark: SparkSession, root: str) -> DataFrame:
    """Per article and load date: metadata, rounded scores, label and status, no text.

    Scores come from the stored scored articles, so no page is parsed twice.
    """
    return news.news_sentiment(score_news_sentiment(spark, root))


def ticker_news_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and load date: mean compound × certainty of its fetched stock articles, as stored."""
    return news.ticker_sentiment(score_news_sentiment(spark, root)).select(
        "desc_ticker", "audit_loaded_at", "rt_sentiment_score", "qty_articles")


def add_news_facts(scored: DataFrame, path: str) -> None:
    """Add the scored articles of load dates after the last finished run to the fact table at ``path``.

    The mark is written after the rows. A run that was stopped takes the same dates
    again and replaces what it had stored, so no date is skipped or doubled.
    """
    spark = scored.sparkSession
    marks = VersionedTable(spark, f"{path}_marks")
    new = scored.where(F.col("audit_loaded_at") > (marks.latest_version() or 19700101))
    dates = load_dates(new)
    if dates:
        merge_upsert(spark, path, news.news_sentiment(news.one_row_per_article(new)), ARTICLE_KEY, touched=dates)
        marks.write(spark.range(0, 1, 1, 1).select(F.lit(max(dates)).alias("audit_loaded_at")), max(dates))


def incremental_news_facts(spark: SparkSession, root: str) -> DataFrame:
    """The stored news-sentiment fact, one row per article, load date and category, after new load dates were added."""
    path = work_path(spark, "tables", _tag(root), "news_facts")
    add_news_facts(score_news_sentiment(spark, root), path)
    return spark.read.parquet(path).select(*NEWS_FACT_COLUMNS)


def ingest_market_news(spark: SparkSession, root: str) -> DataFrame:
    """Land the market-news export rows into a raw table partitioned by load date."""
    base = work_path(spark, "tables", _tag(root))
    ingest_news(_headlines(spark, root), f"{base}/raw_market_news", f"{base}/archive_market_news")
    return spark.read.parquet(f"{base}/raw_market_news").select(
        "title", "source", "date", "url", "category", F.col("load_date").cast("string").alias("load_date"))


def _tag(root: str) -> str:
    import hashlib
    return "data-" + hashlib.md5(root.rstrip("/").encode("utf-8")).hexdigest()[:10]
