-- Raw (ticker, load_date) pairs held by more than one row, repeats included.
SELECT ticker, load_date, COUNT(*) AS qty_rows
FROM screener_snapshots
GROUP BY ticker, load_date
HAVING COUNT(*) > 1
