-- Completed years from the parsed IPO time to midnight of each load date, and a label.
WITH panel AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM screener_snapshots)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, load_date
                               ORDER BY trades DESC NULLS LAST, volume DESC NULLS LAST) = 1
), staged AS (
    SELECT ticker, TRY_CAST(load_date AS INTEGER) AS audit_loaded_at,
           CASE
               WHEN regexp_full_match(ipo_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                   THEN try_strptime(ipo_date, '%Y-%m-%dT%H:%M:%S.%gZ')
               WHEN regexp_full_match(ipo_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(ipo_date, '%Y-%m-%dT%H:%M:%S')
               WHEN regexp_full_match(ipo_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(ipo_date, '%Y-%m-%d %H:%M:%S')
               WHEN regexp_full_match(ipo_date, '\d{4}-\d{2}-\d{2}')
                   THEN try_strptime(ipo_date, '%Y-%m-%d')
               WHEN regexp_full_match(ipo_date, '\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}')
                   THEN COALESCE(try_strptime(ipo_date, '%m/%d/%Y %H:%M:%S'),
                                 try_strptime(ipo_date, '%d/%m/%Y %H:%M:%S'))
               WHEN regexp_full_match(ipo_date, '\d{1,2}/\d{1,2}/\d{4}')
                   THEN COALESCE(try_strptime(ipo_date, '%m/%d/%Y'), try_strptime(ipo_date, '%d/%m/%Y'))
           END AS ipo
    FROM panel
), aged AS (
    SELECT ticker, audit_loaded_at,
           CAST(date_sub('year', ipo, try_strptime(CAST(audit_loaded_at AS VARCHAR), '%Y%m%d')) AS INTEGER) AS years
    FROM staged
)
SELECT ticker AS desc_ticker, audit_loaded_at, years AS qty_years_since_ipo,
       CASE WHEN years < 3 THEN 'Recent IPO' WHEN years < 10 THEN 'Mid-Life Company'
            ELSE 'Mature Company' END AS desc_company_maturity
FROM aged
