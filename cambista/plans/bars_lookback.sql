-- Recent valid bars of catalog symbols for the run at the end of the newest bar date.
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
), series AS (
    SELECT k.* FROM kept k
    WHERE k."interval" = CASE WHEN EXISTS (SELECT 1 FROM kept i WHERE i.symbol = k.symbol AND i."interval" = '15m')
                              THEN '15m' ELSE '1d' END
)
SELECT symbol, "interval", ts, seq, close FROM kept
