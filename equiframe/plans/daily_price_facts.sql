-- Daily price fact per panel row: prices as cents, counts truncated to whole
-- numbers, percent text as fractions rounded half up to 4 places, after-hours
-- gaps filled from the session, and the 52-week range split into low and high.
WITH panel AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM screener_snapshots)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, load_date
                               ORDER BY trades DESC NULLS LAST, volume DESC NULLS LAST) = 1
), staged AS (
    SELECT ticker,
           TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
           TRY_CAST(ROUND(TRY_CAST(prev_close AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS prev_close,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(gap AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS gap,
           TRY_CAST(ROUND(TRY_CAST(open AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS open,
           TRY_CAST(ROUND(TRY_CAST(high AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS high,
           TRY_CAST(ROUND(TRY_CAST(low AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS low,
           TRY_CAST(ROUND(TRY_CAST(price AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS close,
           TRY_CAST(ROUND(TRY_CAST(after_hours_close AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS ah_close,
           TRY_CAST(TRUNC(TRY_CAST(trades AS DOUBLE)) AS BIGINT) AS trades,
           TRY_CAST(TRUNC(TRY_CAST(volume AS DOUBLE)) AS BIGINT) AS volume,
           TRY_CAST(TRUNC(TRY_CAST(average_volume AS DOUBLE)) AS BIGINT) AS average_volume,
           TRY_CAST(relative_volume AS DOUBLE) AS relative_volume,
           TRY_CAST(TRUNC(TRY_CAST(after_hours_volume AS DOUBLE)) AS BIGINT) AS ah_volume,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(change AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS change,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(change_from_open AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS change_from_open,
           CAST(ROUND(TRY_CAST(REGEXP_REPLACE(CAST(after_hours_change AS VARCHAR), '[%,\s]', '', 'g')
                               AS DECIMAL(38, 12)), 2) AS DOUBLE) / 100 AS ah_change,
           TRY_CAST(TRIM(SPLIT_PART(range_52_week, '-', 1)) AS DECIMAL(10, 2)) AS low_52,
           TRY_CAST(TRIM(SPLIT_PART(range_52_week, '-', 2)) AS DECIMAL(10, 2)) AS high_52
    FROM panel
)
SELECT md5(ticker) AS sk_asset_ticker, ticker AS desc_ticker,
       try_strptime(CAST(audit_loaded_at AS VARCHAR), '%Y%m%d') AS dt_session_date,
       prev_close AS mnt_previous_close_price, gap AS pct_price_gap,
       open AS mnt_open_price, high AS mnt_high_price, low AS mnt_low_price, close AS mnt_close_price,
       COALESCE(ah_close, close) AS mnt_after_hours_close_price,
       trades AS qty_trades, volume AS qty_volume, average_volume AS qty_average_volume,
       relative_volume AS rt_relative_volume_ratio,
       COALESCE(ah_volume, volume) AS qty_after_hours_volume,
       change AS pct_price_change, change_from_open AS pct_price_change_from_open,
       COALESCE(ah_change, 0) AS pct_after_hours_price_change,
       low_52 AS mnt_52_week_low_price, high_52 AS mnt_52_week_high_price,
       audit_loaded_at
FROM staged
