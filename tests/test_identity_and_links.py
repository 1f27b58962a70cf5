"""Identity versions, article links and source ages against plain Python, on made-up rows."""

from __future__ import annotations

import random
from datetime import datetime

from equiframe.operators import news

LOADS = (20230102, 20230103, 20230105, 20230109, 20230110)


def test_only_fetched_stock_articles_link_to_their_tickers(spark):
    rows = [("k1", "u1", "Stock", "Success", "AA, BB,,AA", 20230102), ("k1", "u1", "Stock", "Success", "AA", 20230102),
            ("k1", "u1", "Stock", "Success", "AA", 20230103), ("k2", "u2", "Stock", "Failed", "AA", 20230102),
            ("k3", "u3", "Market", "Success", "AA", 20230102), ("k4", "u4", "Stock", "Success", None, 20230102)]
    fetched = spark.createDataFrame(rows, "sk_news_article string, desc_news_url string, desc_news_category string, "
                                          "audit_fetch_status string, desc_news_related_tickers string, audit_loaded_at int")
    found = sorted((r.desc_ticker, r.sk_news_article, r.audit_loaded_at) for r in news.ticker_links(fetched).collect())
    assert found == [("AA", "k1", 20230102), ("AA", "k1", 20230103), ("BB", "k1", 20230102)]
