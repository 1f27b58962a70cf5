"""News facts are built from stored scores, and the finished tables are checked against their rules."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from equiframe.operators import news as operators
from equiframe.plans import news
from equiframe.session import new_run_path
from equiframe.sources.sinks import VersionedTable, path_exists


def test_a_second_run_reads_no_page_and_adds_nothing(spark, sf_small, monkeypatch):
    first = sorted(map(str, news.incremental_news_facts(spark, sf_small).collect()))
    monkeypatch.setattr(operators, "attach_pages", None)
    monkeypatch.setattr(operators, "score_articles", None)
    assert sorted(map(str, news.incremental_news_facts(spark, sf_small).collect())) == first
    keys = ["sk_news_article", "audit_loaded_at", "desc_news_category"]
    articles = news.news_article_union(spark, sf_small).select(*keys).distinct()
    assert news.incremental_news_facts(spark, sf_small).select(*keys).exceptAll(articles).count() == 0
    assert len(first) == articles.count()
    assert news.news_sentiment_fact(spark, sf_small).count() == news.news_article_union(spark, sf_small).count()


def test_only_new_load_dates_are_added_and_the_latest_row_wins(spark, sf_small):
    path = new_run_path(spark, "news-facts")
    row = news.score_news_sentiment(spark, sf_small).limit(1)

    def scored(load, *variants):
        # Made-up repeats of one article.
        parts = [row.withColumns({"audit_loaded_at": F.lit(load), "dt_news_posting": F.lit(when).cast("timestamp"), "desc_news_title": F.lit(title)}) for when, title in variants]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(scored(load, *variants[1:]))

    day = datetime(2024, 1, 2)
    news.add_news_facts(scored(20240103, (None, "z"), (day, "a"), (day, "b")), path)
    news.add_news_facts(scored(20240103, (day, "late")).unionByName(scored(20240104, (None, "c"))), path)
    found = spark.read.parquet(path).select("audit_loaded_at", "desc_news_title").collect()
    assert sorted(map(tuple, found)) == [(20240103, "b"), (20240104, "c")]


def test_first_scores_and_facts_are_written_once(spark, sf_small):
    scores, facts = new_run_path(spark, "first-scores"), new_run_path(spark, "first-facts")
    scored = news.score_news_sentiment_into(spark, sf_small, scores)
    news.add_news_facts(scored, facts)
    assert not path_exists(spark, f"{scores}_staging") and not path_exists(spark, f"{facts}_staging")
    assert scored.count() == news.news_article_union(spark, sf_small).count()


def test_a_stopped_run_is_taken_up_without_gaps_or_repeats(spark, sf_small, monkeypatch):
    path, scored = new_run_path(spark, "stopped-facts"), news.score_news_sentiment(spark, sf_small)
    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "write", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            news.add_news_facts(scored, path)
    before = sorted(map(str, spark.read.parquet(path).select(*news.NEWS_FACT_COLUMNS).collect()))
    news.add_news_facts(scored, path)
    assert sorted(map(str, spark.read.parquet(path).select(*news.NEWS_FACT_COLUMNS).collect())) == before
    assert VersionedTable(spark, f"{path}_marks").latest_version() == scored.agg(F.max("audit_loaded_at")).first()[0]
