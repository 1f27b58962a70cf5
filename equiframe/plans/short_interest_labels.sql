-- Band labels of short interest rate, short float and days to cover per panel row.
WITH panel AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM screener_snapshots)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, load_date
                               ORDER BY trades DESC NULLS LAST, volume DESC NULLS LAST) = 1
), staged AS (
    SELECT ticker, TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
           CAST(ROUND(TRY_CAST(short_interest AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS rate,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(short_float AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS float_share,
           short_ratio
    FROM panel
)
SELECT ticker AS desc_ticker, audit_loaded_at,
       CASE WHEN rate < 0.05 THEN 'Low short interest' WHEN rate < 0.10 THEN 'Moderate short interest'
            WHEN rate < 0.20 THEN 'High short interest' ELSE 'Extreme short interest' END AS desc_short_interest,
       CASE WHEN float_share < 0.05 THEN 'Low short float' WHEN float_share < 0.10 THEN 'Moderate short float'
            WHEN float_share < 0.20 THEN 'High short float' ELSE 'Crowded short' END AS desc_short_float,
       CASE WHEN short_ratio < 1 THEN 'Very easy to cover' WHEN short_ratio < 3 THEN 'Easy to cover'
            WHEN short_ratio < 7 THEN 'Hard to cover' ELSE 'Very hard to cover' END AS desc_short_ratio
FROM staged
