-- Trailing 20-, 50- and 200-row means of the close per ticker, exact in whole
-- cents and rounded half up (NULL closes skipped, short frames at the start).
WITH panel AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM screener_snapshots)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, load_date
                               ORDER BY trades DESC NULLS LAST, volume DESC NULLS LAST) = 1
), cents AS (
    SELECT ticker AS desc_ticker,
           TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
           CAST(TRY_CAST(ROUND(TRY_CAST(price AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) * 100 AS BIGINT) AS c
    FROM panel
), sums AS (
    SELECT desc_ticker, audit_loaded_at,
           SUM(c) OVER w20 AS s20, COUNT(c) OVER w20 AS n20,
           SUM(c) OVER w50 AS s50, COUNT(c) OVER w50 AS n50,
           SUM(c) OVER w200 AS s200, COUNT(c) OVER w200 AS n200
    FROM cents
    WINDOW w20 AS (PARTITION BY desc_ticker ORDER BY audit_loaded_at NULLS FIRST
                   ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w50 AS (PARTITION BY desc_ticker ORDER BY audit_loaded_at NULLS FIRST
                   ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
           w200 AS (PARTITION BY desc_ticker ORDER BY audit_loaded_at NULLS FIRST
                    ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
)
SELECT desc_ticker, audit_loaded_at,
       CASE WHEN n20 > 0 THEN SIGN(s20) * ((ABS(s20) * 2 + n20) // (2 * n20)) / 100.0 END AS sma_20,
       CASE WHEN n50 > 0 THEN SIGN(s50) * ((ABS(s50) * 2 + n50) // (2 * n50)) / 100.0 END AS sma_50,
       CASE WHEN n200 > 0 THEN SIGN(s200) * ((ABS(s200) * 2 + n200) // (2 * n200)) / 100.0 END AS sma_200
FROM sums
