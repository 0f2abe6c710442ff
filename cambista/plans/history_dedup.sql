-- The last line per run key of the landed history.
SELECT * FROM snapshot_history
QUALIFY row_number() OVER (PARTITION BY snapshot_time_lima, symbol ORDER BY file_row DESC) = 1
