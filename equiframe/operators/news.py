"""News articles from both feeds, their page text and per-ticker sentiment.

Stock headlines come from screener rows and are deduplicated per URL and load
date; the market feed keeps its rows as they are. Both take one article shape
so that they can be unioned, matched with crawled pages, scored and linked
back to tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiframe.functions import columns as C
from equiframe.operators.sentiment import SCORE_COLUMNS, classify_sentiment, score_texts
from equiframe.operators.staging import stage_market_news
from equiframe.operators.text import fetch_status_col, paragraph_text_col
from equiframe.sources.tables import broadcast_small

ARTICLE_COLUMNS = ("sk_news_article", "desc_news_title", "desc_news_source", "dt_news_posting",
                   "desc_news_url", "desc_news_category", "desc_news_related_tickers",
                   "audit_loaded_at")
ARTICLE_KEY = ("sk_news_article", "audit_loaded_at", "desc_news_category")


def asset_headlines(staged: DataFrame) -> DataFrame:
    """Ticker, title, posting time and URL of screener rows that carry a headline."""
    return staged.filter(F.col("desc_news_title").isNotNull() & F.col("desc_news_url").isNotNull()) \
        .select("desc_ticker", "desc_news_title", "dt_news_posting", "desc_news_url", "audit_loaded_at")


def related_tickers(headlines: DataFrame) -> DataFrame:
    """Distinct tickers per URL and load date, ascending binary order, joined with ', '."""
    return headlines.groupBy("desc_news_url", "audit_loaded_at").agg(
        F.array_sort(F.collect_set("desc_ticker")).alias("_tickers")).select(
        "desc_news_url", "audit_loaded_at",
        F.array_join("_tickers", ", ").alias("desc_news_related_tickers"),
        F.size("_tickers").alias("qty_tickers"))


def dedupe_articles(headlines: DataFrame) -> DataFrame:
    """One canonical headline per URL and load date, with its sorted ticker list.

    The canonical row has the latest posting time (NULL last), then the
    greatest title. One aggregation computes both the pick and the ticker set,
    and repeated rows collapse map-side.
    """
    best = F.max(F.struct(F.col("dt_news_posting").alias("t"), F.col("desc_news_title").alias("title")))
    grouped = headlines.groupBy("desc_news_url", "audit_loaded_at").agg(
        best.alias("_best"), F.array_sort(F.collect_set("desc_ticker")).alias("_tickers"))
    return grouped.select(
        "desc_news_url", "audit_loaded_at",
        F.col("_best.title").alias("desc_news_title"),
        F.col("_best.t").alias("dt_news_posting"),
        F.array_join("_tickers", ", ").alias("desc_news_related_tickers"))


def attach_publisher(news: DataFrame, lookup: DataFrame, domain: str = "_domain") -> DataFrame:
    """Publisher name by exact domain; an unknown domain gives NULL."""
    names = broadcast_small(lookup.select(F.col("domain").alias(domain), F.col("source_name")))
    return news.join(names, domain, "left")


def asset_news(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deduplicated stock headlines in the article shape."""
    articles = dedupe_articles(asset_headlines(staged)).withColumn(
        "_domain", C.url_domain_col("desc_news_url"))
    with_source = attach_publisher(articles, lookup)
    return with_source.select(
        C.surrogate_key_col("desc_news_url").alias("sk_news_article"),
        "desc_news_title", F.col("source_name").alias("desc_news_source"), "dt_news_posting",
        "desc_news_url", F.lit("Stock").alias("desc_news_category"),
        "desc_news_related_tickers", "audit_loaded_at")


def unknown_publishers(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stock articles whose domain matches no publisher, with that domain."""
    return asset_news(staged, lookup).filter(F.col("desc_news_source").isNull()).select(
        "desc_news_url", "audit_loaded_at", C.url_domain_col("desc_news_url").alias("domain"))


def market_news(raw_headlines: DataFrame) -> DataFrame:
    """The market feed in the article shape; no deduplication, empty ticker list."""
    staged = stage_market_news(raw_headlines)
    return staged.select(
        C.surrogate_key_col("desc_news_url").alias("sk_news_article"),
        "desc_news_title", "desc_news_source", "dt_news_posting", "desc_news_url",
        "desc_news_category", F.lit("").alias("desc_news_related_tickers"), "audit_loaded_at")


def union_news(asset_articles: DataFrame, market_articles: DataFrame) -> DataFrame:
    """Both feeds, matched by name; a URL in both feeds stays twice."""
    return asset_articles.select(*ARTICLE_COLUMNS).unionByName(market_articles.select(*ARTICLE_COLUMNS))


def page_texts(pages: DataFrame) -> DataFrame:
    """Paragraph text per crawled URL, extracted once per page."""
    return pages.select(F.col("url").alias("desc_news_url"),
                        F.col("fetched_at").alias("audit_fetched_at"),
                        paragraph_text_col("html").alias("desc_article_text"))


def attach_pages(news: DataFrame, pages: DataFrame, min_chars: int = 1000) -> DataFrame:
    """Each article's page text and fetch status; no page means NULL text and 'Failed'."""
    return attach_texts(news, page_texts(pages), min_chars)


def attach_texts(news: DataFrame, texts: DataFrame, min_chars: int = 1000) -> DataFrame:
    """Like :func:`attach_pages`, from texts that are extracted already."""
    joined = news.join(texts, "desc_news_url", "left")
    return joined.withColumn("audit_fetch_status", fetch_status_col("desc_article_text", min_chars))


def unscored_articles(news: DataFrame, scored: DataFrame | None) -> DataFrame:
    """Articles without a stored score for their key, load date and category."""
    if scored is None:
        return news
    return news.join(scored.select(*ARTICLE_KEY), list(ARTICLE_KEY), "left_anti")


def score_pages(texts: DataFrame, lexicon: DataFrame, min_chars: int = 1000) -> DataFrame:
    """Sentiment scores per URL of all texts that are long enough for a successful fetch."""
    ok = texts.where(fetch_status_col("desc_article_text", min_chars) == "Success")
    return score_texts(ok.select("desc_news_url", "desc_article_text").dropDuplicates(["desc_news_url"]), lexicon)


def score_articles(fetched: DataFrame, lexicon: DataFrame, pages_scored: DataFrame | None = None,
                   run_ts=None) -> DataFrame:
    """Sentiment scores, label and certainty per fetched article.

    Texts are scored once per URL (a URL in both feeds is scored once), and
    only for successful fetches; a failed fetch gets four zeros. ``pages_scored``
    may bring the scores of :func:`score_pages`, for articles that share many pages.
    """
    scores = pages_scored if pages_scored is not None else score_pages(fetched, lexicon)
    joined = fetched.join(scores, "desc_news_url", "left")
    success = F.col("audit_fetch_status") == "Success"
    zeroed = joined.withColumns({c: F.when(success, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.lit(0.0))
                                 for c in SCORE_COLUMNS})
    created = run_ts if run_ts is not None else F.current_timestamp()
    return classify_sentiment(zeroed).withColumn("audit_created_at", created.cast("timestamp"))


SCORED_COLUMNS = ARTICLE_COLUMNS[:-1] + ("desc_article_text",) + SCORE_COLUMNS + (
    "desc_sentiment_score", "rt_sentiment_score_certainty", "audit_fetch_status",
    "audit_fetched_at", "audit_loaded_at", "audit_created_at")


def stage_news_scores(scored: DataFrame) -> DataFrame:
    """Typed scored articles with the five scores rounded to 4 places."""
    rounded = {c: C.r4(c) for c in SCORE_COLUMNS + ("rt_sentiment_score_certainty",)}
    return scored.withColumns(rounded).select(*SCORED_COLUMNS)


def news_sentiment(scored: DataFrame) -> DataFrame:
    """Per article and load date: metadata, rounded scores, label and status, no text."""
    return stage_news_scores(scored).drop("desc_article_text")


def one_row_per_article(scored: DataFrame) -> DataFrame:
    """One row per article, load date and category: the latest posting time, NULL last, then the greatest title and source."""
    rows = scored.select(*[c for c in SCORED_COLUMNS if c != "desc_article_text"])
    order = F.struct("dt_news_posting", "desc_news_title", "desc_news_source")
    best = rows.groupBy(*ARTICLE_KEY).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in ARTICLE_KEY]), order).alias("best"))
    return best.select(*ARTICLE_KEY, "best.*", F.lit(None).cast("string").alias("desc_article_text"))


def ticker_links(fetched: DataFrame) -> DataFrame:
    """One row per ticker and successfully fetched stock article."""
    stock = fetched.filter((F.col("desc_news_category") == "Stock")
                           & (F.col("audit_fetch_status") == "Success"))
    parts = F.transform(F.split("desc_news_related_tickers", ","), lambda t: F.trim(t))
    exploded = stock.select(F.explode(F.filter(parts, lambda t: t != "")).alias("desc_ticker"),
                            "sk_news_article", "desc_news_url", "audit_loaded_at")
    return exploded.dropDuplicates(["desc_ticker", "sk_news_article", "audit_loaded_at"])


def ticker_sentiment(scored: DataFrame) -> DataFrame:
    """Per ticker and load date: mean of compound × certainty over linked articles."""
    staged = stage_news_scores(scored)
    links = ticker_links(staged)
    values = staged.filter(F.col("desc_news_category") == "Stock").select(
        "sk_news_article", "audit_loaded_at",
        (F.col("rt_compound_sentiment_score") * F.col("rt_sentiment_score_certainty")).alias("_sc")
    ).dropDuplicates(["sk_news_article", "audit_loaded_at"])
    joined = links.join(values, ["sk_news_article", "audit_loaded_at"], "inner")
    return joined.groupBy("desc_ticker", "audit_loaded_at").agg(
        F.avg("_sc").alias("_mean_signed_certainty"),
        F.count(F.lit(1)).alias("qty_articles")).withColumn(
        "rt_sentiment_score", C.r4("_mean_signed_certainty"))
