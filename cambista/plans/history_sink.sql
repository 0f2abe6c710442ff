-- The deduplicated landed history as stored, with its local run date.
WITH deduped AS (
    SELECT * FROM snapshot_history
    QUALIFY row_number() OVER (PARTITION BY snapshot_time_lima, symbol ORDER BY file_row DESC) = 1
)
SELECT snapshot_time_lima, snapshot_time_utc, symbol, name, category, price, previous_close, change, change_pct, direction, price_time, substr(snapshot_time_lima, 1, 10) AS snapshot_date FROM deduped
