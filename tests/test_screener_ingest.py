"""Landing screener exports under their fixed columns."""

from __future__ import annotations

from equiframe.operators.staging import screener_schema
from equiframe.plans import history, screener
from equiframe.session import new_run_path
from equiframe.sources.ingest import ingest_screener


def test_landed_table_equals_the_export_after_a_rerun(spark, sf_small):
    raw = screener.raw_screener(spark, sf_small)
    history.ingest_screener_exports(spark, sf_small)
    landed = history.ingest_screener_exports(spark, sf_small)
    assert sorted(landed.dtypes) == sorted(raw.dtypes)
    landed = landed.select(*raw.columns)
    assert landed.count() == raw.count()
    assert landed.exceptAll(raw).isEmpty()


def test_columns_are_bound_by_name(spark):
    # Made-up export rows with vendor headers, a repeated row and a number that is none.
    batch = spark.createDataFrame([("AA", "7%", "12.5", "20230102")] * 2 + [("BB", "-", "n/a", "20230103")], "Ticker string, `Profit Margin` string, `P/E` string, `Load Date` string")
    base = new_run_path(spark, "screener-ingest")
    ingest_screener(batch, screener_schema(), f"{base}/table", f"{base}/archive")
    table = spark.read.schema(screener_schema()).parquet(f"{base}/table")
    rows = table.select("ticker", "profit_margin", "p_e", "company", "load_date").collect()
    assert sorted(rows) == [("AA", "7%", 12.5, None, "20230102")] * 2 + [("BB", "-", None, None, "20230103")]
    assert set(batch.columns) < set(spark.read.parquet(f"{base}/archive").columns)
