-- Raw market-news rows whose category is not exactly Blog or Market (NULL passes).
SELECT title, source, date, url, category, load_date
FROM market_headlines
WHERE category NOT IN ('Blog', 'Market')
