-- Quotes of the scheduled runs that the history missed, from the ticks received by each run.
WITH runs AS (
    SELECT CAST(TRY_CAST(snapshot_time_utc AS TIMESTAMPTZ) AS TIMESTAMP) AS started FROM snapshot_history
), due AS (
    SELECT unnest(generate_series(date_trunc('day', min(started)) + INTERVAL 7 MINUTE, max(started), INTERVAL 15 MINUTE)) AS t FROM runs
), missed AS (
    SELECT t FROM due
    WHERE t >= (SELECT min(started) FROM runs)
      AND t NOT IN (SELECT time_bucket(INTERVAL 15 MINUTE, started, TIMESTAMP '2020-01-01 00:07:00') FROM runs WHERE started IS NOT NULL)
), ticks AS (
    SELECT DISTINCT symbol, CAST(ts AS TIMESTAMP) AS ts, CAST(received_at AS TIMESTAMP) AS received_at, seq, CAST(trim(close) AS DOUBLE) AS close
    FROM price_ticks WHERE regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(close) AS DOUBLE)) AND symbol IN (SELECT symbol FROM instrument_list)
), seen AS (
    SELECT m.t, k.* FROM missed m JOIN ticks k
      ON k.ts <= m.t AND k.received_at <= m.t AND k.ts >= date_trunc('day', m.t) - INTERVAL 9 DAY
), bars AS (
    SELECT t, symbol, '15m' AS step, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, arg_max(close, (ts, seq)) AS close
    FROM seen WHERE ts >= date_trunc('day', t) - INTERVAL 4 DAY GROUP BY ALL
    UNION ALL
    SELECT t, symbol, '1d', CAST(date_trunc('day', ts) AS TIMESTAMP), arg_max(close, (ts, seq)) FROM seen GROUP BY ALL
), newest AS (
    SELECT *, row_number() OVER (PARTITION BY t, symbol, step ORDER BY ts DESC) AS n FROM bars
), two AS (
    SELECT t, symbol,
           max(close) FILTER (step = '15m' AND n = 1) AS q1, max(close) FILTER (step = '15m' AND n = 2) AS q2,
           max(ts) FILTER (step = '15m' AND n = 1) AS q_time,
           max(close) FILTER (step = '1d' AND n = 1) AS d1, max(close) FILTER (step = '1d' AND n = 2) AS d2,
           max(ts) FILTER (step = '1d' AND n = 1) AS d_time
    FROM newest WHERE n <= 2 GROUP BY ALL
), quotes AS (
    SELECT t, symbol, coalesce(q1, d1) AS price, coalesce(q_time, d_time) AS price_time, coalesce(d2, q2) AS previous FROM two
), moves AS (
    SELECT *, CASE WHEN previous <> 0 THEN price - previous END AS move,
           CASE WHEN previous <> 0 THEN (price - previous) / previous * 100 END AS pct
    FROM quotes
)
SELECT strftime(t - INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%S-05:00') AS snapshot_time_lima,
       strftime(t, '%Y-%m-%dT%H:%M:%S+00:00') AS snapshot_time_utc, symbol, name, category,
       CAST(printf('%.6f', price) AS DOUBLE) + 0.0 AS price, CAST(printf('%.6f', previous) AS DOUBLE) + 0.0 AS previous_close,
       CAST(printf('%.6f', move) AS DOUBLE) + 0.0 AS change, CAST(printf('%.4f', pct) AS DOUBLE) + 0.0 AS change_pct,
       CASE WHEN move > 0 THEN 'up' WHEN move < 0 THEN 'down' ELSE 'flat' END AS direction,
       strftime(price_time, '%Y-%m-%dT%H:%M:%S+00:00') AS price_time
FROM moves JOIN instrument_list USING (symbol)
