-- Landed history (batch 0, rank by file row) followed by the run's rows (batch 1, catalog ordinal).
WITH snap AS (
    -- Market snapshot as of the end of the newest bar date, one row per catalog symbol.
    -- Reference statement for DuckDB over the landed tables registered as views.
    WITH bars AS (
        SELECT symbol, "interval", timezone('UTC', ts) AS ts, seq, close,
               timezone('UTC', fetched_at) AS fetched_at
        FROM price_bars
    ), run AS (
        SELECT CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 SECOND AS as_of
        FROM bars
    ), latest AS (
        SELECT * FROM bars
        QUALIFY row_number() OVER (PARTITION BY symbol, "interval", ts ORDER BY fetched_at DESC, seq DESC) = 1
    ), kept AS (
        SELECT l.symbol, l."interval", l.ts, l.close
        FROM latest l, run r
        WHERE l.close IS NOT NULL AND NOT isnan(l.close) AND isfinite(l.close)
          AND l.ts <= r.as_of
          AND ((l."interval" = '15m' AND l.ts >= CAST(CAST(r.as_of AS DATE) - INTERVAL 4 DAY AS TIMESTAMP))
            OR (l."interval" = '1d' AND l.ts >= CAST(CAST(r.as_of AS DATE) - INTERVAL 9 DAY AS TIMESTAMP)))
          AND l.symbol IN (SELECT symbol FROM instrument_list)
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY ts DESC) AS rn FROM kept
    ), per AS (
        SELECT symbol,
               count(*) FILTER (WHERE "interval" = '15m') AS n15,
               count(*) FILTER (WHERE "interval" = '1d') AS n1d
        FROM kept GROUP BY symbol
    ), picked AS (
        SELECT p.symbol, p.n1d,
               CASE WHEN p.n15 > 0 THEN '15m' ELSE '1d' END AS series
        FROM per p
    ), measures AS (
        SELECT pk.symbol,
               max(r.close) FILTER (WHERE r."interval" = pk.series AND r.rn = 1) AS price,
               max(r.ts) FILTER (WHERE r."interval" = pk.series AND r.rn = 1) AS price_time,
               CASE WHEN pk.n1d >= 2 THEN max(r.close) FILTER (WHERE r."interval" = '1d' AND r.rn = 2)
                    ELSE max(r.close) FILTER (WHERE r."interval" = pk.series AND r.rn = 2) END AS previous_close,
               list(CAST(printf('%.6f', r.close) AS DOUBLE) + 0.0 ORDER BY r.ts)
                   FILTER (WHERE r."interval" = pk.series AND r.rn <= 32) AS sparkline
        FROM picked pk JOIN ranked r ON r.symbol = pk.symbol
        GROUP BY pk.symbol, pk.n1d, pk.series
    ), changed AS (
        SELECT *,
               CASE WHEN previous_close IS NOT NULL AND previous_close <> 0 THEN price - previous_close END AS chg,
               CASE WHEN previous_close IS NOT NULL AND previous_close <> 0
                    THEN (price - previous_close) / previous_close * 100 END AS pct
        FROM measures
    )
    SELECT c.symbol, c.name, c.category, c.ordinal,
           CAST(printf('%.6f', m.price) AS DOUBLE) + 0.0 AS price,
           CAST(printf('%.6f', m.previous_close) AS DOUBLE) + 0.0 AS previous_close,
           CAST(printf('%.6f', m.chg) AS DOUBLE) + 0.0 AS change,
           CAST(printf('%.4f', m.pct) AS DOUBLE) + 0.0 AS change_pct,
           CASE WHEN m.symbol IS NULL THEN NULL WHEN m.chg > 0 THEN 'up' WHEN m.chg < 0 THEN 'down' ELSE 'flat' END AS direction,
           m.price_time,
           m.sparkline,
           CASE WHEN m.symbol IS NULL THEN 'error' ELSE 'ok' END AS status,
           CASE WHEN m.symbol IS NULL THEN 'No price data returned.' END AS error
    FROM instrument_list c LEFT JOIN changed m ON m.symbol = c.symbol
), run AS (
    SELECT CAST(CAST(max(timezone('UTC', ts)) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 SECOND AS as_of
    FROM price_bars
), new_rows AS (
    SELECT strftime(r.as_of - INTERVAL 5 HOUR, '%Y-%m-%dT%H:%M:%S') || '-05:00' AS snapshot_time_lima,
           strftime(r.as_of, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS snapshot_time_utc,
           s.symbol, s.name, s.category, s.price, s.previous_close, s.change, s.change_pct, s.direction,
           strftime(s.price_time, '%Y-%m-%dT%H:%M:%S') || '+00:00' AS price_time, s.ordinal
    FROM snap s, run r WHERE s.status = 'ok'
)
SELECT CAST(0 AS INTEGER) AS batch, row_number() OVER (ORDER BY file_row) AS pos, snapshot_time_lima, snapshot_time_utc, symbol, name, category, price, previous_close, change, change_pct, direction, price_time FROM snapshot_history
UNION ALL
SELECT CAST(1 AS INTEGER), CAST(ordinal AS BIGINT), snapshot_time_lima, snapshot_time_utc, symbol, name, category, price, previous_close, change, change_pct, direction, price_time FROM new_rows
