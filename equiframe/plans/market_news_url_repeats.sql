-- Market-news URLs on more than one raw row, with their row and load-date counts.
SELECT url, COUNT(*) AS qty_rows, COUNT(DISTINCT load_date) AS qty_load_dates
FROM market_headlines
WHERE url IS NOT NULL
GROUP BY url
HAVING COUNT(*) > 1
