"""Tickers that a headline names, by symbol or by company name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiframe.sources.tables import broadcast_small


def words_col(text: str | Column) -> Column:
    """Maximal runs of letters and digits, in order."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def ticker_phrases(history: DataFrame) -> DataFrame:
    """Phrases that stand for a ticker while a version of its identity is valid.

    These are the words of its symbol, which must be spelled alike (``symbol``), and every
    leading run of words of its company name in lower case (``symbol`` is NULL).
    """
    symbol, company = F.array_join(words_col("desc_ticker"), " "), words_col("desc_company")
    names = F.transform(F.sequence(F.lit(1), F.size(company)), lambda n: F.struct(
        F.lower(F.array_join(F.slice(company, F.lit(1), n), " ")).alias("phrase"), F.lit(None).cast("string").alias("symbol")))
    names = F.when(F.size(company) > 0, names).otherwise(F.array().cast("array<struct<phrase:string,symbol:string>>"))
    phrases = F.concat(F.array(F.struct(F.lower(symbol).alias("phrase"), symbol.alias("symbol"))), names)
    until = F.date_format("valid_to", "yyyyMMdd").cast("int")
    return history.select("desc_ticker", F.col("audit_loaded_at").alias("valid_from"), until.alias("valid_until"),
                          F.explode(phrases).alias("p")).select("desc_ticker", "valid_from", "valid_until", "p.*").where("phrase != ''")


def headline_tickers(headlines: DataFrame, history: DataFrame) -> DataFrame:
    """``desc_news_url, audit_loaded_at, desc_ticker``: each ticker that a title names, once per URL and load date.

    A title is read from its first word. Of the phrases that start at a word and
    belong to one ticker only, the longest counts, and reading goes on after it.
    So "Acme Steel" names the steel maker although "Acme" alone is shared.
    """
    phrases = ticker_phrases(history)
    longest = phrases.agg(F.max(F.size(F.split("phrase", " ")))).first()[0] or 0
    titles = headlines.select("desc_news_url", "audit_loaded_at", words_col("desc_news_title").alias("words")).distinct()
    title = ["desc_news_url", "audit_loaded_at", "words"]

    starts = titles.select(*title, F.posexplode("words").alias("start", "word"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(max(longest, 1)), F.size("words") - F.col("start")))
    runs = starts.select(*title, "start", F.explode(lengths).alias("length"))
    runs = runs.withColumn("spelled", F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " "))
    found = runs.withColumn("phrase", F.lower("spelled")).join(broadcast_small(phrases), "phrase")
    found = found.where("audit_loaded_at >= valid_from and (valid_until is null or audit_loaded_at < valid_until) and (symbol is null or symbol = spelled)")

    owned = found.groupBy(*title, "start", "length").agg(F.min("desc_ticker").alias("desc_ticker"), F.max("desc_ticker").alias("other"))
    best = owned.where("desc_ticker = other").groupBy(*title, "start").agg(F.max(F.struct("length", "desc_ticker")).alias("best"))
    # A title has few words, so its matches are read in order within the row.
    matches = F.array_sort(F.collect_list(F.struct("start", "best.length", "best.desc_ticker")))
    read = F.aggregate(
        "matches", F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("tickers")),
        lambda state, m: F.when(m["start"] < state["next"], state).otherwise(F.struct(
            (m["start"] + m["length"]).alias("next"), F.array_append(state["tickers"], m["desc_ticker"]).alias("tickers"))),
        lambda state: state["tickers"])
    named = best.groupBy(*title).agg(matches.alias("matches"))
    return named.select("desc_news_url", "audit_loaded_at", F.explode(read).alias("desc_ticker")).distinct()
