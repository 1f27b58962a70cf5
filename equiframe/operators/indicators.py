"""Rolling price indicators per ticker.

Frames count rows, not days: an n-row frame is the current session and up to
n - 1 earlier sessions of the same ticker, shorter at the start. All frames
share one window specification, so Spark sorts the panel once per ticker.
Means of the decimal close are exact decimals, so half-up rounding to cents
does not depend on floating-point noise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiframe.functions.columns import r2

TICKER = "desc_ticker"
LOAD = "audit_loaded_at"
CLOSE = "mnt_close_price"


def _frame(n: int, ticker: str = TICKER, order: str = LOAD):
    return Window.partitionBy(ticker).orderBy(order).rowsBetween(1 - n, 0)


def moving_average_cols(periods: Sequence[int] = (20, 50, 200), close: str = CLOSE):
    """Trailing simple moving averages of the close, rounded to cents."""
    return {f"sma_{n}": r2(F.avg(close).over(_frame(n))) for n in periods}


def moving_averages(prices: DataFrame, periods: Sequence[int] = (20, 50, 200),
                    close: str = CLOSE) -> DataFrame:
    return prices.withColumns(moving_average_cols(periods, close))


def bollinger_band_cols(n: int = 20, k: float = 2.0, close: str = CLOSE):
    """Middle, upper and lower band and the position within the bands.

    The mean and sample deviation are unrounded; bands and position that are
    undefined (a single row, or zero deviation for the position) are 0.
    """
    w = _frame(n)
    mean_exact = F.avg(close).over(w)
    mean = mean_exact.cast("double")
    sd = F.stddev_samp(F.col(close).cast("double")).over(w)
    width = F.lit(float(k)) * sd
    return {
        "bb_middle": r2(mean_exact),
        "bb_upper": F.coalesce(r2(mean + width), F.lit(0.0)),
        "bb_lower": F.coalesce(r2(mean - width), F.lit(0.0)),
        "bb_z": F.coalesce(r2(F.try_divide(F.col(close).cast("double") - mean, width)), F.lit(0.0)),
    }


def bollinger_bands(prices: DataFrame, n: int = 20, k: float = 2.0, close: str = CLOSE) -> DataFrame:
    return prices.withColumns(bollinger_band_cols(n, k, close))


def macd(prices: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
         close: str = CLOSE) -> DataFrame:
    """MACD line, signal and histogram from simple (not exponential) averages."""
    line = F.round(F.avg(close).over(_frame(fast)) - F.avg(close).over(_frame(slow)), 2)
    with_line = prices.withColumn("_macd_line", line)
    sig = F.round(F.avg("_macd_line").over(_frame(signal)), 2)
    return with_line.withColumn("_macd_signal", sig).withColumns({
        "macd_line": F.col("_macd_line").cast("double"),
        "macd_signal": F.col("_macd_signal").cast("double"),
        "macd_histogram": F.round(F.col("_macd_line") - F.col("_macd_signal"), 2).cast("double"),
    }).drop("_macd_line", "_macd_signal")


def technical_indicators(prices: DataFrame, close: str = CLOSE) -> DataFrame:
    """SMA 20/50/200, Bollinger 20×2 and MACD 12/26/9 as columns of the price rows."""
    with_bands = prices.withColumns({**moving_average_cols(close=close),
                                     **bollinger_band_cols(close=close)})
    return macd(with_bands, close=close)


INDICATOR_COLUMNS = ("sma_20", "sma_50", "sma_200", "bb_middle", "bb_upper", "bb_lower",
                     "bb_z", "macd_line", "macd_signal", "macd_histogram")
