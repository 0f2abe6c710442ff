-- The run envelope of the snapshot run: metadata, counts, per-symbol status in catalog order and the error list.
WITH bars AS (
    SELECT symbol, "interval", timezone('UTC', ts) AS ts, seq, close, timezone('UTC', fetched_at) AS fetched_at
    FROM price_bars
), run AS (
    SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 SECOND AS as_of FROM bars
), latest AS (
    SELECT * FROM bars
    QUALIFY row_number() OVER (PARTITION BY symbol, "interval", ts ORDER BY fetched_at DESC, seq DESC) = 1
), kept AS (
    SELECT l.symbol, l."interval", l.ts, l.seq, l.close
    FROM latest l, run r
    WHERE l.close IS NOT NULL AND NOT isnan(l.close) AND isfinite(l.close)
      AND l.ts <= r.as_of
      AND ((l."interval" = '15m' AND l.ts >= CAST(CAST(r.as_of AS DATE) - INTERVAL 4 DAY AS TIMESTAMP))
        OR (l."interval" = '1d' AND l.ts >= CAST(CAST(r.as_of AS DATE) - INTERVAL 9 DAY AS TIMESTAMP)))
      AND l.symbol IN (SELECT symbol FROM instrument_list)
), quotes AS (
    SELECT c.ordinal, c.symbol,
           CASE WHEN c.symbol IN (SELECT symbol FROM kept) THEN 'ok' ELSE 'error' END AS status
    FROM instrument_list c
)
SELECT 'yfinance' AS source,
       strftime(r.as_of, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS fetched_at_utc,
       strftime(r.as_of - INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%S') || '-05:00' AS fetched_at_lima,
       '15m' AS "interval", '5d' AS period,
       count(*) AS count, count(*) FILTER (WHERE status = 'ok') AS ok_count,
       count(*) FILTER (WHERE status = 'error') AS error_count,
       list({'ordinal': ordinal, 'symbol': symbol, 'status': status} ORDER BY ordinal) AS data,
       coalesce(list({'symbol': symbol, 'error': 'No price data returned.'} ORDER BY ordinal)
                FILTER (WHERE status = 'error'), []) AS errors
FROM quotes, run r
GROUP BY r.as_of
