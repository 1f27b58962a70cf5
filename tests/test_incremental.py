"""Jobs that build their tables one load date at a time end where a full build does,
and a second run changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from equiframe.operators import facts, indicators
from equiframe.plans import history, screener
from equiframe.session import work_path

KEY = ["desc_ticker", "audit_loaded_at"]


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_daily_price_upsert_equals_full_build(spark, sf_small):
    cols = history.incremental_daily_prices_upsert(spark, sf_small).columns
    full = screener.daily_price_facts(spark, sf_small)
    first = _sorted(history.incremental_daily_prices_upsert(spark, sf_small), cols)
    assert first == _sorted(full, cols)
    again = _sorted(history.incremental_daily_prices_upsert(spark, sf_small), cols)
    assert again == first


def test_technicals_refresh_equals_full_build(spark, sf_small):
    cols = [*KEY, *indicators.INDICATOR_COLUMNS]
    got = _sorted(history.incremental_technicals_refresh(spark, sf_small), cols)
    want = _sorted(screener.technical_facts(spark, sf_small), cols)
    assert got == want
    assert _sorted(history.incremental_technicals_refresh(spark, sf_small), cols) == got


def test_identity_replay_equals_backfilled_history(spark, sf_small):
    cols = ["desc_ticker", "desc_company", "desc_sector", "desc_industry", "desc_country",
            "desc_exchange", "desc_index", "audit_loaded_at", "valid_from", "valid_to"]
    replay = _sorted(history.identity_snapshot_daily_replay(spark, sf_small), cols)
    backfill = _sorted(history.asset_identity_history(spark, sf_small), cols)
    assert replay == backfill
    assert _sorted(history.identity_snapshot_daily_replay(spark, sf_small), cols) == replay


def test_identity_history_on_odd_rows_has_one_open_version_per_ticker(spark, odd_dir):
    hist = history.asset_identity_history(spark, odd_dir)
    open_versions = hist.filter("valid_to IS NULL").groupBy("desc_ticker").count()
    assert open_versions.filter("count != 1").count() == 0
    tickers = screener.panel(spark, odd_dir).select("desc_ticker").distinct().count()
    assert open_versions.count() == tickers


def test_company_facts_equal_full_builds_and_a_lagging_table_catches_up(spark, sf_small):
    raw = screener.raw_screener(spark, sf_small)
    middle = sorted(r[0] for r in raw.select("load_date").distinct().collect())[1]
    # As after a stop: ownership facts are stored up to an early date, the others not at all.
    history.upsert_by_date(raw.where(raw.load_date <= middle), history._table(spark, sf_small, "ownership_incremental"), facts.ownership)
    got = history.incremental_company_facts_refresh(spark, sf_small)
    for full in (screener.fundamental_facts, screener.ownership_facts, screener.valuation_facts):
        want = full(spark, sf_small)
        cols = [*KEY, *[c for c in got.columns if c in want.columns and c not in KEY]]
        assert len(cols) > 4
        assert _sorted(got.join(want.select(*KEY), KEY, "left_semi"), cols) == _sorted(want, cols)
    assert got.count() == screener.panel(spark, sf_small).count()


def test_reprocessing_mends_recent_dates_only(spark, sf_small):
    raw, path = screener.raw_screener(spark, sf_small), work_path(spark, "prices-to-correct")
    right = screener.daily_price_facts(spark, sf_small)
    # Made-up fault: every stored close is one too high.
    right.withColumn("mnt_close_price", (F.col("mnt_close_price") + 1).cast("decimal(10,2)")).write.partitionBy("audit_loaded_at").parquet(path)
    history.reprocess_recent_prices(raw, path, loads=2)
    dates = sorted({r[0] for r in right.select("audit_loaded_at").collect()})
    stored = spark.read.parquet(path)
    got = {(r[0], r[1]): r[2] for r in stored.select(*KEY, "mnt_close_price").collect()}
    want = {(r[0], r[1]): r[2] for r in right.select(*KEY, "mnt_close_price").collect()}
    assert got.keys() == want.keys()
    for key, close in want.items():
        if close is not None:
            assert got[key] - close == (0 if key[1] in dates[-2:] else 1)
    history.reprocess_recent_prices(raw, path, loads=2)
    assert {(r[0], r[1]): r[2] for r in spark.read.parquet(path).select(*KEY, "mnt_close_price").collect()} == got
