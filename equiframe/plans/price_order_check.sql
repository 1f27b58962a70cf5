-- Staged rows (repeats kept) whose open or close lies outside the low-high range.
WITH staged AS (
    SELECT ticker AS desc_ticker,
           TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
           TRY_CAST(ROUND(TRY_CAST(open AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS mnt_open_price,
           TRY_CAST(ROUND(TRY_CAST(high AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS mnt_high_price,
           TRY_CAST(ROUND(TRY_CAST(low AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS mnt_low_price,
           TRY_CAST(ROUND(TRY_CAST(price AS DECIMAL(38, 12)), 2) AS DECIMAL(10, 2)) AS mnt_close_price
    FROM screener_snapshots
), flagged AS (
    SELECT *,
           COALESCE(NOT (mnt_low_price <= mnt_open_price AND mnt_open_price <= mnt_high_price), FALSE)
               AS flag_open_outside,
           COALESCE(NOT (mnt_low_price <= mnt_close_price AND mnt_close_price <= mnt_high_price), FALSE)
               AS flag_close_outside
    FROM staged
)
SELECT * FROM flagged WHERE flag_open_outside OR flag_close_outside
