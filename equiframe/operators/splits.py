"""Stock splits found in a price history, and prices restated so that they don't jump at them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def split_factor_col(last_price: Column, previous_close: Column, slack: float = 0.05) -> Column:
    """New shares per old one where the vendor's previous close was restated against the stored price.

    A factor is a whole number from 2, or one over it for a reverse split, that
    the ratio of both prices meets within ``slack``; else it is 1.
    """
    def whole(ratio: Column) -> Column:
        near = F.floor(ratio + 0.5).cast("double")
        return F.when((near >= 2) & (ratio / near).between(1 - slack, 1 + slack), near)

    usable = (last_price > 0) & (previous_close > 0)
    factor = F.coalesce(whole(last_price / previous_close), 1 / whole(previous_close / last_price), F.lit(1.0))
    return F.when(usable, factor).otherwise(F.lit(1.0))


def adjust_for_splits(prices: DataFrame, average_rows: int = 20) -> DataFrame:
    """Split factor, restated close and volume, and the moving average of the restated close, for every row.

    ``prices`` has ``desc_ticker, audit_loaded_at, price, prev_close, volume``, one row per ticker
    and load date. A row is restated by all splits on later rows.
    """
    order = Window.partitionBy("desc_ticker").orderBy("audit_loaded_at")
    last_price = F.last("price", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = prices.withColumn("_last", last_price).withColumn("rt_split_factor", split_factor_col(F.col("_last"), F.col("prev_close")))
    # Read from the newest row back, so the product runs along instead of starting anew for each row.
    backwards = Window.partitionBy("desc_ticker").orderBy(F.desc("audit_loaded_at")).rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("_later", F.coalesce(F.product("rt_split_factor").over(backwards), F.lit(1.0)))
    found = found.withColumns({"rt_adjusted_close": F.col("price") / F.col("_later"), "qty_adjusted_volume": F.col("volume") * F.col("_later")})
    average = F.avg("rt_adjusted_close").over(order.rowsBetween(1 - average_rows, 0))
    return found.select("desc_ticker", "audit_loaded_at", "rt_split_factor", "rt_adjusted_close", "qty_adjusted_volume",
                        average.alias(f"rt_adjusted_sma_{average_rows}"))
