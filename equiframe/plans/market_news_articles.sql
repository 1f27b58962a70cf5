-- The market feed in the article shape, one row per raw row. Posting time: the
-- first layout whose whole-text shape matches and that parses, else NULL.
SELECT md5(url) AS sk_news_article,
       title AS desc_news_title,
       source AS desc_news_source,
       CASE
           WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
               THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S.%gZ')
           WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
               THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S')
           WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
               THEN try_strptime(date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
               THEN try_strptime(date, '%Y-%m-%d')
           WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}')
               THEN COALESCE(try_strptime(date, '%m/%d/%Y %H:%M:%S'), try_strptime(date, '%d/%m/%Y %H:%M:%S'))
           WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}')
               THEN COALESCE(try_strptime(date, '%m/%d/%Y'), try_strptime(date, '%d/%m/%Y'))
       END AS dt_news_posting,
       url AS desc_news_url,
       category AS desc_news_category,
       '' AS desc_news_related_tickers,
       TRY_CAST(load_date AS INTEGER) AS audit_loaded_at
FROM market_headlines
