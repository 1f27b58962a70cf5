-- Articles of both feeds together, no deduplication.
WITH src AS (
    SELECT ticker, news_title, news_url,
           TRY_CAST(load_date AS INTEGER) AS k,
           CASE
               WHEN regexp_full_match(news_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                   THEN try_strptime(news_time, '%Y-%m-%dT%H:%M:%S.%gZ')
               WHEN regexp_full_match(news_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(news_time, '%Y-%m-%dT%H:%M:%S')
               WHEN regexp_full_match(news_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(news_time, '%Y-%m-%d %H:%M:%S')
               WHEN regexp_full_match(news_time, '\d{4}-\d{2}-\d{2}')
                   THEN try_strptime(news_time, '%Y-%m-%d')
               WHEN regexp_full_match(news_time, '\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}')
                   THEN COALESCE(try_strptime(news_time, '%m/%d/%Y %H:%M:%S'),
                                 try_strptime(news_time, '%d/%m/%Y %H:%M:%S'))
               WHEN regexp_full_match(news_time, '\d{1,2}/\d{1,2}/\d{4}')
                   THEN COALESCE(try_strptime(news_time, '%m/%d/%Y'), try_strptime(news_time, '%d/%m/%Y'))
           END AS posted
    FROM screener_snapshots
    WHERE news_title IS NOT NULL AND news_url IS NOT NULL
), canonical AS (
    SELECT news_url, k, news_title, posted
    FROM src
    QUALIFY ROW_NUMBER() OVER (PARTITION BY news_url, k ORDER BY posted DESC NULLS LAST, news_title DESC) = 1
), tickers AS (
    SELECT news_url, k, STRING_AGG(DISTINCT ticker, ', ' ORDER BY ticker) AS related
    FROM src
    GROUP BY news_url, k
), asset_articles AS (
    SELECT md5(c.news_url) AS sk_news_article,
           c.news_title AS desc_news_title,
           p.source_name AS desc_news_source,
           c.posted AS dt_news_posting,
           c.news_url AS desc_news_url,
           'Stock' AS desc_news_category,
           t.related AS desc_news_related_tickers,
           c.k AS audit_loaded_at
    FROM canonical c
    JOIN tickers t ON t.news_url = c.news_url AND t.k IS NOT DISTINCT FROM c.k
    LEFT JOIN publisher_domains p
        ON p.domain = REGEXP_REPLACE(REGEXP_EXTRACT(c.news_url, '^https?://([^/]*)', 1), '^www\.', '')
), market_articles AS (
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
)
SELECT * FROM asset_articles
UNION ALL
SELECT * FROM market_articles
