"""Rolling indicators against hand-worked answers and a brute-force recomputation."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd

from equiframe.operators import indicators as I


def _prices(spark, rows):
    return spark.createDataFrame(
        [(t, d, Decimal(str(c)) if c is not None else None) for t, d, c in rows],
        "desc_ticker string, audit_loaded_at int, mnt_close_price decimal(10,2)")


def test_moving_average_short_frames(spark):
    df = _prices(spark, [("A", 1, 10), ("A", 2, 12), ("A", 3, 14)])
    got = I.moving_averages(df).orderBy("audit_loaded_at").collect()
    assert [(r.sma_20, r.sma_50, r.sma_200) for r in got] == [(10.0, 10.0, 10.0), (11.0, 11.0, 11.0),
                                                              (12.0, 12.0, 12.0)]


def test_bollinger_known_answer(spark):
    df = _prices(spark, [("A", 1, 10), ("A", 2, 12), ("A", 3, 14)])
    got = I.bollinger_bands(df).orderBy("audit_loaded_at").collect()
    assert [(r.bb_middle, r.bb_upper, r.bb_lower, r.bb_z) for r in got] == [
        (10.0, 0.0, 0.0, 0.0), (11.0, 13.83, 8.17, 0.35), (12.0, 16.0, 8.0, 0.5)]


def test_macd_known_answer(spark):
    df = _prices(spark, [("A", d, d) for d in range(1, 41)])
    got = {r.audit_loaded_at: (r.macd_line, r.macd_signal, r.macd_histogram)
           for r in I.macd(df).collect()}
    assert got[13] == (0.5, 0.06, 0.44)
    assert got[40] == (7.0, 7.0, 0.0)


def test_frames_count_rows_per_ticker_with_gaps(spark):
    # Two tickers with irregular date gaps; frames must count rows, not days.
    rng = np.random.default_rng(7)
    rows = []
    for t in ("A", "B"):
        day = 20240101
        for _ in range(260):
            day += int(rng.integers(1, 4))
            rows.append((t, day, round(float(rng.uniform(5, 500)), 2)))
    got = I.technical_indicators(_prices(spark, rows)).toPandas().sort_values(
        ["desc_ticker", "audit_loaded_at"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["desc_ticker", "audit_loaded_at", "close"]).sort_values(
        ["desc_ticker", "audit_loaded_at"]).reset_index(drop=True)
    closes = {t: [Decimal(str(c)) for tt, _, c in sorted(rows) if tt == t] for t in ("A", "B")}
    for n in (20, 50, 200):
        want = []
        for t in ("A", "B"):
            xs = closes[t]
            for i in range(len(xs)):
                frame = xs[max(0, i - n + 1): i + 1]
                want.append(float((sum(frame) / len(frame)).quantize(Decimal("0.01"), ROUND_HALF_UP)))
        assert got[f"sma_{n}"].tolist() == want
    sd = pdf.groupby("desc_ticker")["close"].transform(lambda s: s.rolling(20, min_periods=1).std())
    mean = pdf.groupby("desc_ticker")["close"].transform(lambda s: s.rolling(20, min_periods=1).mean())
    want_upper = (mean + 2 * sd).fillna(0.0)
    assert np.allclose(got["bb_upper"], want_upper, atol=0.0051)
