-- Open, high, low and close per symbol and local day of the deduplicated history.
WITH last_rows AS (
    SELECT * FROM snapshot_history
    QUALIFY row_number() OVER (PARTITION BY snapshot_time_lima, symbol ORDER BY file_row DESC) = 1
), days AS (
    SELECT CAST(left(snapshot_time_lima, 10) AS DATE) AS snapshot_date, symbol,
           arg_min(price, (CAST(snapshot_time_utc AS TIMESTAMPTZ), file_row)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, (CAST(snapshot_time_utc AS TIMESTAMPTZ), file_row)) AS close, count(*) AS n_runs
    FROM last_rows WHERE isfinite(price) GROUP BY ALL
), moved AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS prev_close FROM days
)
SELECT *, CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close * 100 END AS change_pct FROM moved
