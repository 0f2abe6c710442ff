-- The snapshot at every scheduled run (minutes 7, 22, 37, 52 UTC) over the bar dates, each run
-- seeing only the fetches made by then. Brute force: every run meets the fetches of its lookback.
WITH bars AS (
    SELECT symbol, "interval", timezone('UTC', ts) AS ts, seq, close, timezone('UTC', fetched_at) AS fetched_at
    FROM price_bars
    WHERE symbol IN (SELECT symbol FROM instrument_list)
), span AS (
    SELECT CAST(min(ts) AS DATE) AS lo, CAST(max(ts) AS DATE) AS hi FROM bars
), runs AS (
    SELECT unnest(generate_series(CAST(lo AS TIMESTAMP) + INTERVAL 7 MINUTE,
                                  CAST(hi AS TIMESTAMP) + INTERVAL 1432 MINUTE, INTERVAL 15 MINUTE)) AS run_time
    FROM span
), seen AS (
    SELECT r.run_time, b.*
    FROM runs r JOIN bars b
      ON b.fetched_at <= r.run_time AND b.ts <= r.run_time
     AND b.ts >= CAST(CAST(r.run_time AS DATE) - INTERVAL 9 DAY AS TIMESTAMP)
), latest AS (
    SELECT * FROM seen
    QUALIFY row_number() OVER (PARTITION BY run_time, symbol, "interval", ts ORDER BY fetched_at DESC, seq DESC) = 1
), kept AS (
    SELECT * FROM latest
    WHERE close IS NOT NULL AND NOT isnan(close) AND isfinite(close)
      AND ("interval" = '1d' OR ts >= CAST(CAST(run_time AS DATE) - INTERVAL 4 DAY AS TIMESTAMP))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_time, symbol, "interval" ORDER BY ts DESC) AS rn,
           count(*) OVER (PARTITION BY run_time, symbol, "interval") AS n
    FROM kept
), per AS (
    SELECT run_time, symbol,
           coalesce(max(n) FILTER (WHERE "interval" = '15m'), 0) AS n15,
           coalesce(max(n) FILTER (WHERE "interval" = '1d'), 0) AS n1d,
           max(close) FILTER (WHERE "interval" = '15m' AND rn = 1) AS i1,
           max(ts) FILTER (WHERE "interval" = '15m' AND rn = 1) AS i1_ts,
           max(close) FILTER (WHERE "interval" = '15m' AND rn = 2) AS i2,
           max(close) FILTER (WHERE "interval" = '1d' AND rn = 1) AS d1,
           max(ts) FILTER (WHERE "interval" = '1d' AND rn = 1) AS d1_ts,
           max(close) FILTER (WHERE "interval" = '1d' AND rn = 2) AS d2
    FROM ranked WHERE rn <= 2 GROUP BY run_time, symbol
), quotes AS (
    SELECT run_time, symbol,
           CASE WHEN n15 > 0 THEN i1 ELSE d1 END AS price,
           CASE WHEN n15 > 0 THEN i1_ts ELSE d1_ts END AS price_time,
           CASE WHEN n1d >= 2 THEN d2 WHEN n15 > 0 THEN i2 ELSE d2 END AS previous_close
    FROM per
), changed AS (
    SELECT *,
           CASE WHEN previous_close IS NOT NULL AND previous_close <> 0 THEN price - previous_close END AS chg,
           CASE WHEN previous_close IS NOT NULL AND previous_close <> 0
                THEN (price - previous_close) / previous_close * 100 END AS pct
    FROM quotes
)
SELECT r.run_time, c.symbol,
       CAST(printf('%.6f', q.price) AS DOUBLE) + 0.0 AS price,
       CAST(printf('%.6f', q.previous_close) AS DOUBLE) + 0.0 AS previous_close,
       CAST(printf('%.6f', q.chg) AS DOUBLE) + 0.0 AS change,
       CAST(printf('%.4f', q.pct) AS DOUBLE) + 0.0 AS change_pct,
       CASE WHEN q.symbol IS NULL THEN NULL WHEN q.chg > 0 THEN 'up' WHEN q.chg < 0 THEN 'down' ELSE 'flat' END AS direction,
       q.price_time,
       CASE WHEN q.symbol IS NULL THEN 'error' ELSE 'ok' END AS status
FROM runs r CROSS JOIN instrument_list c
LEFT JOIN changed q ON q.run_time = r.run_time AND q.symbol = c.symbol
