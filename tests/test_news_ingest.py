"""Landing news exports: the table keeps text as text, the archive keeps the batch as it came."""

from __future__ import annotations

from equiframe.plans import news
from equiframe.session import new_run_path
from equiframe.sources.ingest import ingest_news, read_landed_csv


def test_all_columns_of_the_landed_table_are_text(spark, sf_small):
    landed = news.ingest_market_news(spark, sf_small)
    assert {kind for _, kind in landed.dtypes} == {"string"}


def test_archive_keeps_repeated_rows_that_the_table_drops(spark):
    # Made-up export rows.
    rows = [("t", "s", "d", "u", "Blog", "20230102")] * 2
    batch = spark.createDataFrame(rows, "title string, source string, date string, url string, category string, load_date string")
    base = new_run_path(spark, "news-ingest")
    ingest_news(batch, f"{base}/table", f"{base}/archive")
    assert spark.read.parquet(f"{base}/archive").count() == 2
    assert spark.read.parquet(f"{base}/table").count() == 1


def test_csv_exports_come_back_exactly(spark, tmp_path):
    # Made-up values that are awkward in CSV.
    titles = ['a, "b"', " outer blanks ", "two\nlines", "C:\\new\\", "NA", "null", "é \u2713", '"', "x" * 200_000]
    for day, part in (("20240102", titles[:5]), ("20240103", titles[5:])):
        folder = tmp_path / "exports" / f"load_date={day}"
        folder.mkdir(parents=True)
        lines = ["URL,Title,Category", *['u,"' + t.replace('"', '""') + '",' for t in part]]
        (folder / "export.csv").write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    raw = f"{tmp_path}/raw"
    for _ in range(2):
        ingest_news(read_landed_csv(spark, f"{tmp_path}/exports"), raw, f"{tmp_path}/archive")
        found = spark.read.parquet(raw)
        assert sorted((r.title, r.url, r.category, r.source, str(r.load_date)) for r in found.collect()) == sorted(
            (t, "u", None, None, "20240102" if t in titles[:5] else "20240103") for t in titles)
    assert (tmp_path / "archive" / "year=2024" / "month=01" / "day=02").is_dir()
