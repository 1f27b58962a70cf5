"""Backtests: what prices did around news and after factor scores."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiframe.operators import factors, indicators, scores
from equiframe.operators.ranking import percentile_rank
from equiframe.plans.news import asset_news_articles
from equiframe.plans.screener import KEY, panel
from equiframe.session import materialize

QUINTILE_SCORES = {
    "value": "rt_value_score", "technical": "rt_technical_score", "fundamental": "rt_fundamental_score",
    "momentum": "rt_momentum_score", "short_squeeze": "rt_short_squeeze_score",
}


def price_reaction(articles: DataFrame, sessions: DataFrame) -> DataFrame:
    """Last close before each article's posting day and first close from then on.

    ``articles`` holds ``desc_news_url, desc_ticker, dt_news_posting``;
    ``sessions`` the key and close of each ticker's trading days. Posting days
    are placed among the sessions of their ticker, one row per day however many
    articles name it, so one ordered pass finds both neighbours without a range
    join. Where a neighbour is missing, its columns and the reaction are NULL.
    """
    day = F.date_format("dt_news_posting", "yyyyMMdd").cast("int")
    articles = articles.withColumn("_day", day)
    closes = sessions.where("mnt_close_price > 0").select(
        "desc_ticker", F.col("audit_loaded_at").alias("_day"),
        F.struct(F.col("audit_loaded_at").alias("at"), F.col("mnt_close_price").alias("close")).alias("_session"))
    asked = articles.select("desc_ticker", "_day").distinct().withColumn("_session", F.lit(None).cast(closes.schema["_session"].dataType))

    # On the posting day itself the question (NULL) comes first, so that day's close counts as after.
    order = Window.partitionBy("desc_ticker").orderBy("_day", F.col("_session").asc_nulls_first())
    before = F.last("_session", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.last("_session", ignorenulls=True).over(
        Window.partitionBy("desc_ticker").orderBy(F.desc("_day"), F.col("_session").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, 0))
    placed = closes.unionByName(asked).withColumn("_before", before).withColumn("_after", after).where("_session is null")
    found = articles.join(placed.drop("_session"), ["desc_ticker", "_day"], "left")
    return found.select(
        "desc_news_url", "desc_ticker", "dt_news_posting",
        F.col("_before.at").alias("before_loaded_at"), F.col("_before.close").alias("mnt_close_before"),
        F.col("_after.at").alias("after_loaded_at"), F.col("_after.close").alias("mnt_close_after"),
        (F.col("_after.close").cast("double") / F.col("_before.close").cast("double") - 1).alias("rt_price_reaction"))


def news_price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """Price move of each ticker around every stock article that names it.

    An article that stays in the feed counts once, as on its first load date.
    """
    first = asset_news_articles(spark, root).groupBy("desc_news_url").agg(
        F.min_by(F.struct("dt_news_posting", "desc_news_related_tickers"), "audit_loaded_at").alias("first"))
    tickers = F.explode(F.array_distinct(F.split("first.desc_news_related_tickers", ", "))).alias("desc_ticker")
    articles = first.where("first.dt_news_posting is not null").select("desc_news_url", "first.dt_news_posting", tickers)
    return price_reaction(materialize(articles.where("desc_ticker != ''"), "article-tickers"), panel(spark, root))


def returns_by_quintile(scored: DataFrame) -> DataFrame:
    """Row count, load dates and mean ``forward_return`` per ``score_name`` and quintile of ``score``.

    Rows are ranked within their score and load date, ties sharing the lowest
    rank; quintile 1 holds the lowest scores.
    """
    day = ["score_name", "audit_loaded_at"]
    ranked = materialize(percentile_rank(scored, {"_rank": "score"}, day, [*day, "forward_return"]), "ranked-scores")
    sizes = ranked.groupBy(*day).agg(F.count("*").alias("_rows"))
    # The rank is a whole number of rows below, divided by the others of the day.
    below = F.round(F.col("_rank") * (F.col("_rows") - 1)).cast("long")
    placed = ranked.join(sizes, day).withColumn("quintile", (F.floor(below * 5 / F.col("_rows")) + 1).cast("int"))
    return placed.groupBy("score_name", "quintile").agg(
        F.count("*").alias("qty_rows"), F.countDistinct("audit_loaded_at").alias("qty_load_dates"),
        F.avg("forward_return").alias("rt_mean_forward_return"))


def scores_with_returns(spark: SparkSession, root: str, sessions: int = 20) -> DataFrame:
    """``audit_loaded_at, forward_return`` and the factor scores of every panel row that has a return over its next ``sessions`` rows."""
    close, later = F.col("mnt_close_price"), F.lead("mnt_close_price", sessions).over(
        Window.partitionBy("desc_ticker").orderBy("audit_loaded_at"))
    rows = indicators.technical_indicators(panel(spark, root)).withColumn(
        "forward_return", F.when((close > 0) & (later > 0), later.cast("double") / close.cast("double") - 1))
    keep = ["desc_industry", "flag_shortable_asset", "forward_return", *factors.VALUATION_INPUTS]
    # Scores replace the ranks they are made of before any row moves on.
    scored = factors.rank_all_factors(rows, keep=keep).select(
        *KEY, "desc_industry", "forward_return", *factors.VALUATION_INPUTS, "rt_momentum_score",
        scores.technical_score_col().alias("rt_technical_score"),
        scores.fundamental_score_col().alias("rt_fundamental_score"),
        scores.short_squeeze_score_col().alias("rt_short_squeeze_score"))
    scored = materialize(scored, "factor-scores")
    # The valuation factors keep the other columns, so the value score needs no join back. They leave out rows without an industry.
    known = F.col("desc_ticker").isNotNull() & F.col("audit_loaded_at").isNotNull()
    valued = factors.valuation_factors(scored).withColumn("rt_value_score", F.when(known, scores.value_score_col()))
    found = valued.unionByName(scored.where("desc_industry is null"), allowMissingColumns=True)
    return found.where("forward_return is not null").select("audit_loaded_at", "forward_return", *QUINTILE_SCORES.values())


def score_forward_returns(spark: SparkSession, root: str, sessions: int = 20) -> DataFrame:
    """Mean return over the next ``sessions`` panel rows of a ticker, by quintile of five factor scores."""
    scored = scores_with_returns(spark, root, sessions)
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("score_name"), F.col(column).alias("score"))
                               for name, column in QUINTILE_SCORES.items()])).alias("s")
    return returns_by_quintile(scored.select("audit_loaded_at", "forward_return", each).select(
        "audit_loaded_at", "forward_return", "s.*").where("score is not null"))


def fit_weights(rows: DataFrame, scores: Mapping[str, str], target: str = "forward_return", day: str = "audit_loaded_at") -> DataFrame:
    """One weight per score that together explain ``target`` best, by least squares within each day.

    Only differences to the mean of the same day count, so a day on which all
    prices moved says nothing about the scores. Spark sums products per day and
    over all days; only the sums, a few numbers at any size, are solved on the
    driver. If no single set of weights is best, all are NULL.
    """
    names = list(scores)
    used = rows.select(day, target, *scores.values()).dropna(subset=[target, *scores.values()])
    columns = [*scores.values(), target]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    daily = used.groupBy(day).agg(F.count("*").alias("n"), *[(F.covar_pop(a, b) * F.count("*")).alias(f"s{i}") for i, (a, b) in enumerate(pairs)])
    total = daily.agg(F.coalesce(F.sum("n"), F.lit(0)), *[F.coalesce(F.sum(f"s{i}"), F.lit(0.0)) for i in range(len(pairs))]).first()
    sums = np.zeros((len(columns), len(columns)))
    for (a, b), value in zip(pairs, total[1:], strict=True):
        i, j = columns.index(a), columns.index(b)
        sums[i, j] = sums[j, i] = value
    k = len(names)
    spread = np.sqrt(np.diag(sums)[:k])
    weights = [None] * k
    # Scores are brought to one scale, so the rank doesn't depend on their units.
    if (spread > 1e-9 * max(total[0], 1) ** 0.5).all():
        scaled = sums[:k, :k] / np.outer(spread, spread)
        if np.linalg.matrix_rank(scaled, tol=1e-9) == k:
            weights = (np.linalg.solve(scaled, sums[:k, k] / spread) / spread).tolist()
    return rows.sparkSession.createDataFrame(
        [(name, weight, total[0]) for name, weight in zip(names, weights, strict=True)], "score_name string, rt_weight double, qty_rows long")


def fitted_score_weights(spark: SparkSession, root: str, sessions: int = 20) -> DataFrame:
    """How much each of four factor scores deserves to count in predicting the return over the next ``sessions`` rows."""
    fitted = {name: QUINTILE_SCORES[name] for name in ("value", "technical", "fundamental", "momentum")}
    return fit_weights(scores_with_returns(spark, root, sessions), fitted)


def risk_profile(closes: DataFrame, sessions_per_year: int = 252) -> DataFrame:
    """Volatility, beta and deepest drawdown of every ticker from ``desc_ticker, audit_loaded_at, mnt_close_price``.

    A return compares a close with the ticker's previous one; the market return of a
    date is the plain mean of all of them. A drawdown compares a close with the
    highest close so far. Sessions without a positive close are left out.
    """
    order = Window.partitionBy("desc_ticker").orderBy("audit_loaded_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = closes.where("mnt_close_price > 0").select("desc_ticker", "audit_loaded_at", F.col("mnt_close_price").cast("double").alias("close"))
    # Of equal highest closes the latest is the peak, so the date is compared after the close.
    rows = rows.withColumns({"change": F.col("close") / F.lag("close").over(order) - 1, "peak": F.max(F.struct("close", "audit_loaded_at")).over(so_far)})
    rows = materialize(rows.withColumn("drawdown", F.col("close") / F.col("peak.close") - 1), "daily-returns")
    market = rows.groupBy("audit_loaded_at").agg(F.avg("change").alias("market"))
    # There is one market row for each load date, so it goes to every task.
    joined = rows.join(F.broadcast(market), "audit_loaded_at").withColumn("market", F.when(F.col("change").isNotNull(), F.col("market")))
    worst = F.min(F.struct("drawdown", "audit_loaded_at", F.col("peak.audit_loaded_at").alias("peak_at")))
    found = joined.groupBy("desc_ticker").agg(
        F.count("*").alias("qty_sessions"), F.count("change").alias("returns"), F.stddev_samp("change").alias("deviation"),
        F.covar_pop("change", "market").alias("covariance"), F.var_pop("market").alias("variance"), worst.alias("worst"))
    enough = F.col("returns") >= 2
    return found.select(
        "desc_ticker", "qty_sessions", F.when(enough, F.col("deviation") * sessions_per_year ** 0.5).alias("rt_volatility"),
        F.when(enough & (F.col("variance") > 0), F.col("covariance") / F.col("variance")).alias("rt_beta"), F.col("worst.drawdown").alias("rt_max_drawdown"),
        F.col("worst.peak_at").alias("peak_loaded_at"), F.col("worst.audit_loaded_at").alias("trough_loaded_at"))


def price_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Risk figures of every ticker from its whole price history."""
    return risk_profile(panel(spark, root))
