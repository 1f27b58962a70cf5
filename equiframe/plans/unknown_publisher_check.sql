-- Stock-news articles (one per URL and load date) whose domain is not in the lookup.
WITH articles AS (
    SELECT DISTINCT news_url, TRY_CAST(load_date AS INTEGER) AS audit_loaded_at
    FROM screener_snapshots
    WHERE news_title IS NOT NULL AND news_url IS NOT NULL
), domains AS (
    SELECT news_url AS desc_news_url, audit_loaded_at,
           REGEXP_REPLACE(REGEXP_EXTRACT(news_url, '^https?://([^/]*)', 1), '^www\.', '') AS domain
    FROM articles
)
SELECT * FROM domains
WHERE domain NOT IN (SELECT domain FROM publisher_domains)
