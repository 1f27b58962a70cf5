"""Jobs that keep tables or stream state: reruns change nothing, grains hold."""

from __future__ import annotations
from equiframe.plans import news
from equiframe.streaming import jobs as streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_news_scoring_is_restart_safe(spark, sf_small):
    first = news.score_news_sentiment(spark, sf_small).drop("audit_created_at")
    rows = _rows(first)
    assert len(rows) == news.news_article_union(spark, sf_small).count()
    again = news.score_news_sentiment(spark, sf_small).drop("audit_created_at")
    assert _rows(again) == rows
    # The market feed keeps repeated rows, so a key may occur more than once,
    # but never more often than in the article union itself.
    key = ["sk_news_article", "audit_loaded_at", "desc_news_category"]
    stored = _rows(again.groupBy(*key).count())
    union = _rows(news.news_article_union(spark, sf_small).groupBy(*key).count())
    assert stored == union


def test_news_ingest_reruns_safely(spark, sf_small):
    first = _rows(news.ingest_market_news(spark, sf_small))
    assert _rows(news.ingest_market_news(spark, sf_small)) == first


def test_streams_resume_without_repeats(spark, odd_dir):
    first = _rows(streams.streaming_market_news_first_seen(spark, odd_dir))
    assert len({r[0] for r in first}) == len(first)
    assert _rows(streams.streaming_market_news_first_seen(spark, odd_dir)) == first
    counts = _rows(streams.streaming_news_counts_by_posting_day(spark, odd_dir))
    assert _rows(streams.streaming_news_counts_by_posting_day(spark, odd_dir)) == counts
    latest = _rows(streams.streaming_latest_ticker_state(spark, odd_dir))
    assert len({r[0] for r in latest}) == len(latest)


def test_session_calendar_spans_load_dates(spark, odd_dir):
    import duckdb

    from equiframe.plans.screener import session_calendar

    lo, hi = duckdb.sql(
        f"SELECT min(TRY_CAST(load_date AS INT)), max(TRY_CAST(load_date AS INT)) "
        f"FROM read_parquet('{odd_dir}/screener_snapshots.parquet')").fetchall()[0]
    days = sorted(r.desc_iso_date for r in session_calendar(spark, odd_dir).collect())
    assert days[0].replace("-", "") == str(lo) and days[-1].replace("-", "") == str(hi)
    assert len(days) == len(set(days))
