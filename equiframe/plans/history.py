"""Stateful jobs: identity history, and facts maintained one load date at a time.

Each incremental job keeps its table under the shared checkpoint folder,
reads only what a run needs (the high-water mark, touched partitions, a
bounded per-ticker tail) and commits each date so that a restart resumes
without duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiframe.operators import facts, identity, indicators
from equiframe.operators.staging import asset_panel, price_sessions, screener_schema
from equiframe.plans.news import _tag
from equiframe.plans.screener import KEY, panel, raw_screener
from equiframe.session import new_run_path, work_path
from equiframe.sources.ingest import ingest_screener
from equiframe.sources.sinks import VersionedTable, high_water_mark, list_dirs, merge_upsert

# Rows per ticker an indicator refresh needs before the new session: the
# 200-row moving average needs 199 earlier rows; MACD's signal needs 33.
LOOKBACK_ROWS = 199
DAILY_PRICES = (
    "sk_asset_ticker", "desc_ticker", "dt_session_date", "mnt_close_price", "qty_volume",
    "mnt_previous_close_price", "pct_price_change", "audit_loaded_at")


def _table(spark: SparkSession, root: str, name: str) -> str:
    return work_path(spark, "tables", _tag(root), name)


def stage_by_date(df: DataFrame, name: str) -> tuple[DataFrame, list[int]]:
    """Write ``df`` once, partitioned by load key, and list its dates in ascending order.

    Jobs that go date by date then read one small folder per date instead of
    deduplicating and typing the raw rows again for each.
    """
    spark = df.sparkSession
    path = new_run_path(spark, name)
    # Rows of one date go to few tasks, so each date gets few files.
    df.hint("rebalance", "audit_loaded_at").write.partitionBy("audit_loaded_at").parquet(path)
    dates = sorted(int(d.split("=")[1]) for d in list_dirs(spark, path) if d.startswith("audit_loaded_at="))
    return (spark.read.schema(df.schema).parquet(path) if dates else df.limit(0)), dates


def rows_after(raw: DataFrame, mark: int) -> DataFrame:
    """Raw rows of later load dates; the text comparison reaches the scan."""
    return raw.filter(F.col("load_date") > F.lit(str(mark)))


def _of_date(staged: DataFrame, load: int) -> DataFrame:
    return staged.filter(F.col("audit_loaded_at") == load)


def ingest_screener_exports(spark: SparkSession, root: str) -> DataFrame:
    """Land the screener export rows into a raw table partitioned by load date, and archive them as they came."""
    table, schema = _table(spark, root, "raw_screener"), screener_schema()
    ingest_screener(raw_screener(spark, root), schema, table, _table(spark, root, "archive_screener"))
    return spark.read.schema(schema).parquet(table).select(*schema.names)


# --- identity -----------------------------------------------------------------------

def asset_identity_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the backfilled type-2 identity history and return it.

    The table is fully determined by the data, so a rerun writes the same
    versions (same keys, validity and version ids). Each run writes a folder of
    its own, so a run that is stopped leaves the last history in place.
    """
    table = VersionedTable(spark, _table(spark, root, "asset_identity_backfill"))
    table.write(identity.identity_history(panel(spark, root)), (table.latest_version() or 0) + 1)
    return table.read()


def asset_identity_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Current identity of every ticker with its hashed key."""
    return identity.identity_dimension(identity.identity_history(panel(spark, root)))


def identity_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Each identity change of a ticker and the attributes that changed."""
    return identity.identity_changes(identity.identity_history(panel(spark, root)))


def identity_snapshot_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """Apply the snapshot once per load date, each step seeing only that date.

    Each date that changes anything is committed as a new version of the
    history table in one write, so a step is atomic. A rerun goes on after the
    newest version; dates without changes are looked at again and change nothing.
    """
    table = VersionedTable(spark, _table(spark, root, "identity_replay"))
    done = table.latest_version()
    rows = asset_panel(rows_after(raw_screener(spark, root), done or 0))
    staged, dates = stage_by_date(rows.select("desc_ticker", *identity.TRACKED, "audit_loaded_at"), "identity-days")
    history = table.read(done) if done is not None else None
    for load in dates:
        day = _of_date(staged, load)
        if history is None or not identity.snapshot_changes(history, day, load).isEmpty():
            table.write(identity.apply_snapshot(history, day, load), load)
            history = table.read(load)
    return table.read()


# --- daily prices -----------------------------------------------------------------------

def upsert_by_date(raw: DataFrame, path: str, build: Callable[[DataFrame], DataFrame]) -> None:
    """Merge what ``build`` makes of every load date after the stored high-water mark.

    The mark is read once. Dates are merged in ascending order, so a run that
    was stopped goes on at the first date that is missing.
    """
    spark = raw.sparkSession
    staged, dates = stage_by_date(build(asset_panel(rows_after(raw, high_water_mark(spark, path)))), "new-days")
    for load in dates:
        merge_upsert(spark, path, _of_date(staged, load), KEY, touched=[load])


def incremental_daily_prices_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Daily price fact built one load date at a time by keyed merge."""
    path = _table(spark, root, "daily_prices_incremental")
    upsert_by_date(raw_screener(spark, root), path, lambda panel: facts.daily_prices(panel).select(*DAILY_PRICES))
    return spark.read.parquet(path).select(*DAILY_PRICES)


def incremental_company_facts_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stored fundamentals, ownership and valuation facts brought up to date, and their main columns side by side.

    Each table has its own high-water mark, so one that lags after a stop
    catches up. The three are written at the same time, since each merge is small.
    """
    builds = {"fundamentals": facts.fundamentals, "ownership": facts.ownership, "valuation": facts.valuation}
    paths = {name: _table(spark, root, f"{name}_incremental") for name in builds}
    raw = raw_screener(spark, root)
    with ThreadPoolExecutor(len(builds)) as pool:
        for done in [pool.submit(upsert_by_date, raw, paths[name], build) for name, build in builds.items()]:
            done.result()
    fundamentals, ownership, valuation = (spark.read.parquet(path) for path in paths.values())
    return fundamentals.select(
        *KEY, "desc_return_on_assets", "desc_profit_margin", "desc_current_ratio", "desc_company_maturity",
    ).join(ownership.select(*KEY, "desc_float_shares", "desc_institutional_ownership", "desc_short_interest"), KEY, "left").join(
        valuation.select(*KEY, "mnt_market_capitalization", "rt_price_earnings_ratio", "desc_analyst_recommendation",
                         "flag_price_below_target"), KEY, "left")


def reprocess_recent_prices(raw: DataFrame, path: str, loads: int = 200) -> None:
    """Merge the newest ``loads`` load dates again, so that corrected exports reach the stored prices.

    A stored row with the same ticker and load date is replaced whole, new ones
    are added and none is deleted; older dates are neither read nor written.
    """
    spark = raw.sparkSession
    recent = raw.select("load_date").distinct().orderBy(F.desc("load_date")).limit(loads)
    first = recent.agg(F.min("load_date")).first()[0]
    if first is None:
        return
    staged, dates = stage_by_date(facts.daily_prices(asset_panel(raw.where(F.col("load_date") >= first))), "corrected-days")
    merge_upsert(spark, path, staged, KEY, touched=dates)


def prices_with_averages(stored: DataFrame) -> DataFrame:
    """Stored prices with the moving averages of their closes, so a corrected close reaches later averages."""
    return indicators.moving_averages(stored).select(
        *KEY, "mnt_open_price", "mnt_high_price", "mnt_low_price", "mnt_close_price",
        "qty_trades", "qty_volume", "sma_20", "sma_50", "sma_200")


# --- technicals -----------------------------------------------------------------------

def sessions_with_tail(new_rows: DataFrame, tail: VersionedTable) -> DataFrame:
    """New panel rows below the stored last sessions of each ticker, so that indicators see their history.

    Tail rows hold only the key and the close; their other columns are NULL.
    """
    before = tail.read()
    return new_rows if before is None else new_rows.unionByName(before, allowMissingColumns=True)


def last_sessions(sessions: DataFrame) -> DataFrame:
    """The last ``LOOKBACK_ROWS`` sessions of every ticker: rows, not dates, so tickers with gaps are exact."""
    order = Window.partitionBy("desc_ticker").orderBy(F.col("audit_loaded_at").desc())
    rows = sessions.select(*KEY, "mnt_close_price").withColumn("_n", F.row_number().over(order))
    return rows.filter(F.col("_n") <= LOOKBACK_ROWS).drop("_n")


def refresh_technicals(spark: SparkSession, raw: DataFrame, out_path: str, tail_path: str) -> None:
    """Compute the new dates' indicators from the stored per-ticker tail, and merge them date by date.

    Frames only look back, so one pass gives every new date the values that a
    pass of its own would. The tail moves on after the last merge; a run that
    was stopped before starts from the old tail and merges what is missing.
    """
    tail_table = VersionedTable(spark, tail_path)
    before = tail_table.latest_version() or 0
    sessions = price_sessions(asset_panel(rows_after(raw, before))).select(*KEY, "mnt_close_price")
    new_rows, dates = stage_by_date(sessions, "technical-days")
    if not dates:
        return
    mark = high_water_mark(spark, out_path)
    window_rows = sessions_with_tail(new_rows, tail_table)
    computed = indicators.technical_indicators(window_rows).filter(F.col("audit_loaded_at") > max(mark, before))
    staged, missing = stage_by_date(computed.select(*KEY, *indicators.INDICATOR_COLUMNS), "technical-values")
    for load in missing:
        merge_upsert(spark, out_path, _of_date(staged, load), KEY, touched=[load])
    tail_table.write(last_sessions(window_rows), dates[-1])


def incremental_technicals_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Technical indicators refreshed per new load date from stored history."""
    out_path = _table(spark, root, "technicals_incremental")
    refresh_technicals(spark, raw_screener(spark, root), out_path,
                       _table(spark, root, "technicals_tail"))
    return spark.read.parquet(out_path).select(*KEY, *indicators.INDICATOR_COLUMNS)
