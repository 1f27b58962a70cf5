-- Distinct tickers carrying each headline URL on each load date, in binary order.
SELECT news_url AS desc_news_url,
       TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
       STRING_AGG(DISTINCT ticker, ', ' ORDER BY ticker) AS desc_news_related_tickers,
       CAST(COUNT(DISTINCT ticker) AS INTEGER) AS qty_tickers
FROM screener_snapshots
WHERE news_title IS NOT NULL AND news_url IS NOT NULL
GROUP BY news_url, TRY_CAST(load_date AS INTEGER)
