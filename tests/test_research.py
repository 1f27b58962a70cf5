"""Backtests against brute force on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from equiframe.plans import screener
from equiframe.plans.research import price_reaction, returns_by_quintile, scores_with_returns
from equiframe.session import new_run_path


def test_price_reaction_takes_the_nearest_sessions(spark):
    sessions = spark.createDataFrame(
        [("A", 20240102, 10.0), ("A", 20240104, 0.0), ("A", 20240105, 12.0), ("A", 20240109, None), ("A", 20240110, 15.0), ("B", 20240103, 7.0)],
        "desc_ticker string, audit_loaded_at int, mnt_close_price double")
    articles = [("u1", "A", dt.datetime(2024, 1, 5, 23, 59)), ("u2", "A", dt.datetime(2024, 1, 4)), ("u3", "A", dt.datetime(2024, 1, 2)),
                ("u4", "A", dt.datetime(2024, 2, 1)), ("u5", "B", dt.datetime(2024, 1, 3)), ("u6", "C", dt.datetime(2024, 1, 3)),
                ("u7", "A", dt.datetime(2024, 1, 5, 1))]
    df = spark.createDataFrame(articles, "desc_news_url string, desc_ticker string, dt_news_posting timestamp")
    got = {r.desc_news_url: (r.mnt_close_before, r.mnt_close_after, r.rt_price_reaction) for r in price_reaction(df, sessions).collect()}
    rise = pytest.approx(0.2)
    assert got == {"u1": (10.0, 12.0, rise), "u2": (10.0, 12.0, rise), "u3": (None, 10.0, None), "u4": (15.0, None, None),
                   "u5": (None, 7.0, None), "u6": (None, None, None), "u7": (10.0, 12.0, rise)}


def test_returns_by_quintile_match_brute_force(spark):
    random.seed(3)
    rows = [(name, day, float(random.randint(0, 9)), random.random()) for name in ("x", "y") for day in (1, 2, 3) for _ in range(random.randint(1, 40))]
    df = spark.createDataFrame(rows, "score_name string, audit_loaded_at int, score double, forward_return double")
    want = {}
    for name, day, score, forward in rows:
        same = [r[2] for r in rows if r[:2] == (name, day)]
        quintile = 1 + 5 * sum(s < score for s in same) // len(same)
        want.setdefault((name, quintile), []).append((day, forward))
    got = {(r[0], r[1]): tuple(r[2:]) for r in returns_by_quintile(df).collect()}
    assert got == {k: (len(v), len({d for d, _ in v}), pytest.approx(sum(f for _, f in v) / len(v))) for k, v in want.items()}


def test_every_priced_row_is_scored_without_a_join_back(spark, sf_small):
    raw = screener.raw_screener(spark, sf_small)
    a, b = [r.ticker for r in raw.select("ticker").distinct().orderBy("ticker").limit(2).collect()]
    # Made-up gaps: one company without an industry, one without a ticker.
    root = new_run_path(spark, "gaps")
    raw.withColumns({"industry": F.when(F.col("ticker") != a, F.col("industry")), "ticker": F.when(F.col("ticker") != b, F.col("ticker"))}) \
        .write.parquet(f"{root}/screener_snapshots.parquet")
    scored = scores_with_returns(spark, root, sessions=0)
    priced = screener.panel(spark, root).where("mnt_close_price > 0")
    assert scored.count() == priced.count()
    assert scored.where("rt_value_score is null").count() == priced.where("desc_industry is null or desc_ticker is null").count() > 0
    # The industry bounds are the only thing that the rows are joined with.
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
