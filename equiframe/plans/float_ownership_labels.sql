-- Band labels of float size and fraction, insider and institutional ownership,
-- and the sign of both transaction fractions, per panel row.
WITH panel AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM screener_snapshots)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, load_date
                               ORDER BY trades DESC NULLS LAST, volume DESC NULLS LAST) = 1
), staged AS (
    SELECT ticker, TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
           TRY_CAST(ROUND(TRY_CAST(shares_float AS DOUBLE) * 1000000.0) AS BIGINT) AS float_shares,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(float_pct AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS float_fraction,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(insider_ownership AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS insider,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(insider_transactions AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS insider_tx,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(institutional_ownership AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS institutional,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(institutional_transactions AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS institutional_tx
    FROM panel
)
SELECT ticker AS desc_ticker, audit_loaded_at,
       CASE WHEN float_shares < 10000000 THEN 'Micro float' WHEN float_shares < 50000000 THEN 'Small float'
            WHEN float_shares < 200000000 THEN 'Medium float' ELSE 'Large float' END AS desc_float_shares,
       CASE WHEN float_fraction < 0.25 THEN 'Very tight float' WHEN float_fraction < 0.50 THEN 'Tight float'
            WHEN float_fraction < 0.75 THEN 'Normal float' ELSE 'Wide float' END AS desc_float_fraction,
       CASE WHEN insider < 0.01 THEN 'Minimal insider ownership' WHEN insider < 0.05 THEN 'Low insider ownership'
            WHEN insider < 0.10 THEN 'Moderate insider ownership' ELSE 'High insider ownership' END
           AS desc_insider_ownership,
       CASE WHEN insider_tx < 0 THEN 'Net selling' WHEN insider_tx = 0 THEN 'Neutral' ELSE 'Net buying' END
           AS desc_insider_transactions,
       CASE WHEN institutional < 0.25 THEN 'Low institutional presence'
            WHEN institutional < 0.50 THEN 'Moderate institutional presence'
            WHEN institutional < 0.75 THEN 'High institutional presence'
            ELSE 'Very high institutional presence' END AS desc_institutional_ownership,
       CASE WHEN institutional_tx < 0 THEN 'Net selling' WHEN institutional_tx = 0 THEN 'Neutral'
            ELSE 'Net buying' END AS desc_institutional_transactions
FROM staged
