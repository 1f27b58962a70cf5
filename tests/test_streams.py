"""Streams over several exports: a late older date, repeats and a restart."""

from __future__ import annotations

from datetime import date, datetime

from equiframe.session import new_run_path
from equiframe.streaming import feeds

NEWS = "title string, source string, date string, url string, category string, load_date string"
STATES = ("ticker string, load_date string, trades long, volume double, no long, price double, prev_close double, change string, news_url string")


def test_news_streams_count_late_and_repeated_items_once(spark):
    base = new_run_path(spark, "news-stream")

    def export(*rows):
        spark.createDataFrame(list(rows), NEWS).write.mode("append").parquet(f"{base}/source")

    def results():
        first = feeds.market_news_first_seen(spark, f"{base}/source", f"{base}/first", f"{base}/first-checkpoint")
        days = feeds.news_counts_by_posting_day(spark, f"{base}/source", f"{base}/days", f"{base}/days-checkpoint")
        return {tuple(r) for r in first.collect()}, {tuple(r) for r in days.collect()}

    # Made-up feed rows.
    export(("b", "s", "2023-01-03", "u1", "Blog", "20230104"), ("a", "s", "2023-01-03", "u1", "Blog", "20230104"), ("c", "s", "no date", "u2", "Blog", "20230104"))
    assert results() == ({("u1", 20230104, "a", "s", "Blog", 1), ("u2", 20230104, "c", "s", "Blog", 1)}, {(date(2023, 1, 3), "Blog", 1)})
    export(("z", "s", "2023-01-03", "u1", "Blog", "20230103"), ("a", "s", "2023-01-03", "u1", "Blog", "20230104"), ("d", "s", "2023-01-03", "u3", "Blog", "20230105"))
    want = ({("u1", 20230103, "z", "s", "Blog", 2), ("u2", 20230104, "c", "s", "Blog", 1), ("u3", 20230105, "d", "s", "Blog", 1)}, {(date(2023, 1, 3), "Blog", 2)})
    assert results() == want
    assert results() == want


def test_ticker_state_ignores_late_older_exports(spark):
    base = new_run_path(spark, "state-stream")

    def state(*rows):
        spark.createDataFrame(list(rows), STATES).write.mode("append").parquet(f"{base}/source")
        found = feeds.latest_ticker_state(spark, f"{base}/source", f"{base}/state", f"{base}/checkpoint")
        return {(r.desc_ticker, r.audit_loaded_at, float(r.mnt_close_price), r.qty_volume) for r in found.collect()}

    # Made-up export rows: AA was exported twice on one date.
    assert state(("AA", "20230104", 5, 70.0, 1, 10.0, 9.0, "1%", None), ("AA", "20230104", 6, 60.0, 1, 11.0, 9.0, "1%", None)) == {("AA", 20230104, 11.0, 60)}
    assert state(("AA", "20230103", 9, 90.0, 1, 12.0, 9.0, "1%", None), ("BB", "20230103", 1, 1.0, 2, 3.0, 3.0, "-", "u")) == {("AA", 20230104, 11.0, 60), ("BB", 20230103, 3.0, 1)}
    assert state(("AA", "20230105", 1, 1.0, 1, 13.0, 9.0, "1%", None)) == {("AA", 20230105, 13.0, 1), ("BB", 20230103, 3.0, 1)}


def test_pages_are_scored_once_however_late_they_arrive(spark, monkeypatch):
    base = new_run_path(spark, "page-stream")
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    scored = []
    score_pages = feeds.score_pages

    def counted(batch, words):
        scored.extend(r.url for r in batch.select("url").collect())
        return score_pages(batch, words)

    monkeypatch.setattr(feeds, "score_pages", counted)

    def arrive(headlines=(), pages=()):
        # Made-up feed rows and pages.
        news = [("t", "s", "2023-01-03", url, "Blog", day) for url, day in headlines]
        spark.createDataFrame(news, NEWS).write.mode("append").parquet(f"{base}/news")
        crawled = [(url, datetime.fromisoformat(at + "+00:00"), html) for url, at, html in pages]
        spark.createDataFrame(crawled, "url string, fetched_at timestamp, html string").write.mode("append").parquet(f"{base}/crawl")
        found = feeds.late_page_scores(spark, f"{base}/news", f"{base}/crawl", lexicon, f"{base}/facts", f"{base}/checkpoint")
        found = found.withColumn("at", found.audit_fetched_at.cast("string"))
        return {r.desc_news_url: (r.first_loaded_at, r.audit_fetch_status, r.at, r.rt_compound_sentiment_score and (r.rt_compound_sentiment_score > 0)) for r in found.collect()}

    good, bad = (f"<p>{word} {'day ' * 300}</p>" for word in ("good", "bad"))
    expired = (20230104, "Expired", None, None)
    assert arrive([("u1", "20230104"), ("u2", "20230104"), ("u3", "20230104"), (None, "20230104")]) == {"u1": expired, "u2": expired, "u3": expired}
    # One page just in time, one at the limit, one without a headline yet.
    first = arrive([("u1", "20230105")], [("u1", "2023-01-10T23:59:59", good), ("u2", "2023-01-11T00:00:00", good), ("u4", "2023-01-01T00:00:00", bad)])
    assert first == {"u1": (20230104, "Success", "2023-01-10 23:59:59", True), "u2": expired, "u3": expired}
    last = arrive([("u4", "20230104"), ("u1", "20230103")], [("u3", "2023-01-05T00:00:00", "<p>short</p>")])
    # An earlier sighting of u1 moves its limit before the fetch.
    assert last == {"u1": (20230103, "Expired", None, None), "u2": expired, "u3": (20230104, "Failed", "2023-01-05 00:00:00", 0.0),
                    "u4": (20230104, "Success", "2023-01-01 00:00:00", False)}
    assert arrive() == last and sorted(scored) == ["u1", "u2", "u3", "u4"]


def test_pages_of_one_file_are_dealt_out_before_they_are_parsed(spark, monkeypatch, capsys):
    # A made-up page and lexicon entry for the test.
    pages = spark.createDataFrame([("u", datetime(2024, 1, 2), "<p>good</p>")], "url string, fetched_at timestamp, html string").coalesce(1)
    monkeypatch.setattr(feeds, "materialize", lambda df, name: df.explain() or df)
    feeds.score_pages(pages, spark.createDataFrame([("good", 1.9)], "token string, valence double"))
    plan = capsys.readouterr().out
    assert plan.index("ArrowEvalPython") < plan.index("Exchange hashpartitioning(url")
