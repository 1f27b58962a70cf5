-- One row when the raw screener holds fewer than 1000 rows (the job's default minimum).
SELECT 'screener_snapshots' AS table_name, COUNT(*) AS qty_rows, CAST(1000 AS BIGINT) AS min_rows
FROM screener_snapshots
HAVING COUNT(*) < 1000
