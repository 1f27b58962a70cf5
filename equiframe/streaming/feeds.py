"""Structured Streaming jobs over landed exports.

Each job reads its source folder as a file stream (any arrival order) and keeps
Spark's checkpoint in the shared checkpoint folder, so a restart resumes where
it stopped. News jobs write what each micro-batch adds, already aggregated, and
combine these parts when the result is read, so a batch costs no more as history
grows. The ticker state has one narrow row per ticker and is rewritten as a new
version. Both are stored by batch id, so a replayed batch replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.functions import columns as C
from equiframe.operators.sentiment import score_texts
from equiframe.operators.staging import SNAPSHOT_ORDER
from equiframe.operators.text import fetch_status_col, paragraph_text_col
from equiframe.session import materialize
from equiframe.sources.sinks import VersionedTable, read_or_none


def run_batches(stream: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None]) -> None:
    """Handle everything that has arrived since the checkpoint, then stop."""
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def run_into_parts(stream: DataFrame, table: str, checkpoint: str, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Store ``aggregate(batch)`` of each micro-batch and return all parts, still to be combined."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    run_batches(stream, checkpoint, write_batch)
    parts = read_or_none(stream.sparkSession, table)
    return None if parts is None else parts.drop("batch")


def stream_glob(path: str) -> str:
    """``path`` as a one-item glob, so a stream can watch a single file or a folder.

    A file stream source takes its path as the folder to list unless the path
    is a glob; wrapping the last segment in braces matches the same file or
    folder while letting the source list it as a glob.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{{{last}}}"


def read_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """A Parquet folder (or file) as a stream, with the schema of its current files."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch) \
        .parquet(stream_glob(path))


# --- market news: first sighting of each URL ----------------------------------------------

def _sightings(batch: DataFrame) -> DataFrame:
    return batch.filter(F.col("url").isNotNull()).groupBy("url", C.load_key_col("load_date").alias("load")).agg(
        F.min(F.struct("title", "source", "category")).alias("item"))


def market_news_first_seen(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """One row per URL: earliest load date, its least title / source / category, date count.

    Parts are kept at (URL, load date) grain, so a late older date simply
    becomes the new first sighting.
    """
    parts = run_into_parts(read_stream(spark, source), table, checkpoint, _sightings)
    if parts is None:
        return spark.createDataFrame([], "url string, first_load int, title string, source string, "
                                         "category string, qty_load_dates bigint")
    first = parts.groupBy("url", "load").agg(F.min("item").alias("item")).groupBy("url").agg(
        F.min(F.struct("load", "item")).alias("f"), F.count(F.lit(1)).alias("qty_load_dates"))
    return first.select("url", F.col("f.load").alias("first_load"), F.col("f.item.title").alias("title"),
                        F.col("f.item.source").alias("source"), F.col("f.item.category").alias("category"),
                        "qty_load_dates")


# --- screener: latest state per ticker ----------------------------------------------------

def latest_ticker_state(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """The newest panel row of every ticker, kept as exports stream in.

    Rows are ordered by load date and then as the panel orders repeated rows, so
    a late older export never replaces a newer state.
    """
    state = VersionedTable(spark, table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        best = F.struct(C.load_key_col("load_date").alias("load"), *SNAPSHOT_ORDER, "news_url")
        rows = batch.groupBy("ticker").agg(F.max(best).alias("best"))
        before = state.latest_version(below=batch_id)
        if before is not None:
            rows = state.read(before).unionByName(rows).groupBy("ticker").agg(F.max("best").alias("best"))
        state.write(rows, batch_id)

    run_batches(read_stream(spark, source), checkpoint, write_batch)
    rows = state.read()
    if rows is None:
        return spark.createDataFrame([], "desc_ticker string, audit_loaded_at int, mnt_close_price decimal(10,2), "
                                         "qty_volume bigint, pct_price_change double, desc_news_url string")
    return rows.select("ticker", "best.*").select(
        F.col("ticker").alias("desc_ticker"), F.col("load").alias("audit_loaded_at"), C.price_col("price").alias("mnt_close_price"),
        C.count_col("volume").alias("qty_volume"), C.parse_percent_col("change").alias("pct_price_change"),
        F.col("news_url").alias("desc_news_url"))


# --- market news: distinct articles per posting day ----------------------------------------

def news_counts_by_posting_day(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Distinct URLs per UTC posting date and category, late and repeated items included.

    The stream's own deduplication state remembers every (day, category, URL)
    already counted, so each micro-batch only adds first sightings.
    """
    stream = read_stream(spark, source)
    firsts = stream.select(
        F.to_date(C.parse_timestamp_col("date")).alias("posting_date"), "category", "url"
    ).filter(F.col("posting_date").isNotNull() & F.col("url").isNotNull()) \
        .dropDuplicates(["posting_date", "category", "url"])
    parts = run_into_parts(firsts, table, checkpoint, lambda batch: batch.groupBy("posting_date", "category").agg(
        F.count(F.lit(1)).alias("qty_articles")))
    if parts is None:
        return spark.createDataFrame([], "posting_date date, category string, qty_articles bigint")
    return parts.groupBy("posting_date", "category").agg(F.sum("qty_articles").alias("qty_articles"))


# --- market news: scores of pages that arrive late -----------------------------------------

def score_pages(batch: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``url, fetched_at, status, compound`` of each fetched page; a page of too little text has 'Failed' and 0."""
    # Pages may arrive in one large file, which one task would parse alone, so they are dealt out first.
    pages = batch.where("url is not null and fetched_at is not null").select("url", "fetched_at", "html").repartition("url")
    pages = pages.select("url", "fetched_at", paragraph_text_col("html").alias("text"))
    pages = pages.withColumn("status", fetch_status_col("text")).withColumn("page", F.sha2("text", 256))
    pages = materialize(pages.withColumn("text", F.when(F.col("status") == "Success", F.col("text"))), "arrived-pages")
    scores = score_texts(pages.where("text is not null").select("page", "text").dropDuplicates(["page"]), lexicon, "page", "text")
    scored = pages.join(scores.select("page", F.col("rt_compound_sentiment_score").alias("score")), "page", "left")
    return scored.select("url", "fetched_at", "status", F.coalesce("score", F.lit(0.0)).alias("compound"))


def late_page_scores(spark: SparkSession, headlines: str, pages: str, lexicon: DataFrame, table: str, checkpoint: str, days: int = 7) -> DataFrame:
    """One row per headline URL: the score of its page, or 'Expired' if none was fetched in time.

    A page counts if it was fetched less than ``days`` days after midnight of the
    URL's first load date. Both streams store narrow facts: when a URL was seen,
    and how a page scored. So every page is read once, when it arrives, and its
    text is not kept. Headlines wait as stored rows, which survive restarts, and
    no operator state grows. The facts are put together on reading, by the times
    in the rows alone, so the order of arrival never changes the result: an
    'Expired' row is mended if a page fetched in time arrives after all.
    """
    def sightings(batch: DataFrame) -> DataFrame:
        return batch.where("url is not null").groupBy("url").agg(F.min(C.load_key_col("load_date")).alias("first_load"))

    seen = run_into_parts(read_stream(spark, headlines), f"{table}/seen", f"{checkpoint}/seen", sightings)
    scored = run_into_parts(read_stream(spark, pages), f"{table}/pages", f"{checkpoint}/pages", lambda batch: score_pages(batch, lexicon))
    if seen is None:
        seen = spark.createDataFrame([], "url string, first_load int")
    if scored is None:
        scored = spark.createDataFrame([], "url string, fetched_at timestamp, status string, compound double")
    # The earliest fetch decides: if it is too late, all others are.
    first = scored.groupBy("url").agg(F.min(F.struct("fetched_at", "status", "compound")).alias("page"))
    rows = seen.groupBy("url").agg(F.min("first_load").alias("first_load")).join(first, "url", "left")
    page = F.when(F.col("page.fetched_at") < C.session_ts_col("first_load") + F.make_dt_interval(F.lit(days)), F.col("page"))
    return rows.select(
        F.col("url").alias("desc_news_url"), F.col("first_load").alias("first_loaded_at"),
        F.coalesce(page["status"], F.lit("Expired")).alias("audit_fetch_status"), page["fetched_at"].alias("audit_fetched_at"),
        page["compound"].alias("rt_compound_sentiment_score"))
