"""Tickers in headlines, split-adjusted prices and fitted score weights, on made-up rows and against plain calculations."""

from __future__ import annotations

import re
from datetime import datetime

import numpy as np
import pytest

from equiframe.operators.headline_tickers import headline_tickers
from equiframe.operators.splits import adjust_for_splits
from equiframe.plans import news, screener
from equiframe.plans.research import fit_weights, risk_profile

HISTORY = "desc_ticker string, desc_company string, audit_loaded_at int, valid_to timestamp"
NEWS = "desc_news_url string, audit_loaded_at int, desc_news_title string"


def test_longest_phrase_of_one_ticker_names_it(spark):
    # Made-up companies: two share a first word, one was renamed, one symbol is an ordinary word.
    history = spark.createDataFrame([
        ("ACS", "Acme Steel Works", 20230101, None), ("ACF", "Acme Foods", 20230101, None), ("ALL", None, 20230101, None),
        ("OLD", "Orion", 20230101, datetime(2023, 2, 1)), ("OLD", "Vega", 20230201, None), ("BR-B", "Brume & Co", 20230101, None)], HISTORY)
    titles = {
        "u1": ("Acme rises", []), "u2": ("ACME STEEL rises, Acme: foods falls", ["ACF", "ACS"]), "u3": ("All is well", []), "u4": ("ALL is well", ["ALL"]),
        "u5": ("Orion up", ["OLD"]), "u6": ("Vega up", []), "u7": ("BR-B and br-b", ["BR-B"]), "u8": ("Acme steel works foods", ["ACS"]), "u9": (None, []), "u10": ("", [])}
    rows = [(u, 20230115, t) for u, (t, _) in titles.items()] * 2 + [("u5", 20230201, "Orion up"), ("u6", 20230201, "Vega up")]
    found = {tuple(r) for r in headline_tickers(spark.createDataFrame(rows, NEWS), history).collect()}
    assert found == {(u, 20230115, t) for u, (_, tickers) in titles.items() for t in tickers} | {("u6", 20230201, "OLD")}


def test_headline_tickers_equal_a_plain_reading(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = sorted(tuple(r) for r in news.market_headline_tickers(spark, root).collect())
    names = {(r.desc_ticker, r.audit_loaded_at): r.desc_company for r in screener.panel(spark, root).select("desc_ticker", "audit_loaded_at", "desc_company").collect()}
    dates = sorted({d for _, d in names})

    def words(text):
        return re.findall(r"[^\W_]+", text or "")

    phrases, current = {}, {}
    for day in dates:
        current |= {t: name for (t, d), name in names.items() if d == day}
        owners = {}
        for ticker, name in current.items():
            parts = [w.lower() for w in words(name)]
            for n in range(1, len(parts) + 1):
                owners.setdefault((False, *parts[:n]), set()).add(ticker)
            owners.setdefault((True, *words(ticker)), set()).add(ticker)
        phrases[day] = owners
    want = set()
    for row in news.stage_market_news(spark, root).select("desc_news_url", "audit_loaded_at", "desc_news_title").distinct().collect():
        known = [d for d in dates if d <= row.audit_loaded_at]
        title, at = words(row.desc_news_title), 0
        while known and at < len(title):
            step = 1
            for n in range(len(title) - at, 0, -1):
                run = title[at:at + n]
                owners = phrases[known[-1]].get((True, *run), set()) | phrases[known[-1]].get((False, *[w.lower() for w in run]), set())
                if len(owners) == 1:
                    want.add((row.desc_news_url, row.audit_loaded_at, *owners))
                    step = n
                    break
            at += step
    assert found == sorted(want) and found


def test_averages_do_not_jump_at_splits(spark):
    # Made-up prices: 3 for 1 after the second row, a missing price, then one share for ten.
    rows = [("A", 1, 90.0, 88.0, 10.0), ("A", 2, 93.0, 90.0, 10.0), ("A", 3, 31.5, 31.0, 30.0), ("A", 4, None, 31.5, 30.0), ("A", 5, 320.0, 315.0, 3.0),
            ("B", 1, 5.0, None, 1.0), ("B", 2, 0.0, 2.5, None), ("B", 3, 4.0, 1.0, 1.0)]
    found = adjust_for_splits(spark.createDataFrame(rows, "desc_ticker string, audit_loaded_at int, price double, prev_close double, volume double"), 2)
    by_row = {(r[0], r[1]): r[2:] for r in found.collect()}
    assert [by_row["A", n][0] for n in range(1, 6)] == [1, 1, 3, 1, pytest.approx(0.1)]
    assert [by_row["A", n][1] for n in range(1, 6)] == [pytest.approx(300), pytest.approx(310), pytest.approx(315), None, 320]
    assert by_row["A", 2][2:] == (pytest.approx(3), pytest.approx(305))
    assert by_row["B", 2][0] == 2 and by_row["B", 3][0] == 1


def test_weights_equal_a_direct_solution(spark):
    rng = np.random.default_rng(4)
    day = rng.integers(0, 30, 600)
    x = rng.random((600, 3))
    y = x @ [0.5, -2.0, 0.1] + day * 0.7 + rng.normal(0, 0.1, 600)
    rows = [(int(d), *map(float, r), float(v)) for d, r, v in zip(day, x, y, strict=True)]
    schema = "audit_loaded_at int, a double, b double, c double, forward_return double"
    table = spark.createDataFrame([*rows, (1, None, 1.0, 1.0, 9.0)], schema)
    centred = np.column_stack([x, y])
    for d in range(30):
        centred[day == d] -= centred[day == d].mean(axis=0)
    want = np.linalg.lstsq(centred[:, :3], centred[:, 3], rcond=None)[0]
    found = {r.score_name: (r.rt_weight, r.qty_rows) for r in fit_weights(table, {"a": "a", "b": "b", "c": "c"}).collect()}
    assert found == {name: (pytest.approx(w), 600) for name, w in zip("abc", want, strict=True)}
    undecided = fit_weights(table.withColumn("c", table.a * 2 + 1), {"a": "a", "b": "b", "c": "c"})
    assert {tuple(r) for r in undecided.collect()} == {(name, None, 600) for name in "abc"}
    assert {tuple(r) for r in fit_weights(table.limit(0), {"a": "a"}).collect()} == {("a", None, 0)}


def test_staged_news_carries_the_given_run_time(spark, sf_small):
    when = datetime(2024, 5, 6, 7, 8, 9)
    assert [r[0] for r in news.stage_market_news(spark, sf_small, when).select("audit_created_at").distinct().collect()] == [when]


def test_risk_figures_equal_a_plain_calculation(spark, sf_small):
    closes = screener.panel(spark, sf_small).select("desc_ticker", "audit_loaded_at", "mnt_close_price")
    table = closes.toPandas().dropna()
    table["close"] = table["mnt_close_price"].astype(float)
    table = table[table["close"] > 0].sort_values(["desc_ticker", "audit_loaded_at"])
    table["change"] = table.groupby("desc_ticker")["close"].pct_change()
    table["market"] = table.groupby("audit_loaded_at")["change"].transform("mean")
    found = {r.desc_ticker: r for r in risk_profile(closes).collect()}
    assert found.keys() == set(table["desc_ticker"])
    for ticker, rows in table.groupby("desc_ticker"):
        r, used = found[ticker], rows.dropna()
        highest = rows["close"].cummax()
        drop = rows["close"] / highest - 1
        trough = rows.loc[drop.idxmin(), "audit_loaded_at"]
        until = rows[rows["audit_loaded_at"] <= trough]
        peak = until.loc[until["close"] == until["close"].max(), "audit_loaded_at"].max()
        assert (r.qty_sessions, r.trough_loaded_at, r.peak_loaded_at) == (len(rows), trough, peak)
        assert r.rt_max_drawdown == pytest.approx(drop.min())
        if len(used) >= 2:
            assert r.rt_volatility == pytest.approx(used["change"].std() * 252 ** 0.5)
            assert r.rt_beta == pytest.approx(np.cov(used["change"], used["market"])[0, 1] / used["market"].var())
