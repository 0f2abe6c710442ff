-- Correlation and sensitivity of daily returns to those of the exchange rate.
WITH latest AS (
    SELECT * FROM price_bars WHERE "interval" = '1d'
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, seq DESC) = 1
), closes AS (
    SELECT symbol, ts, close FROM latest WHERE close IS NOT NULL AND isfinite(close)
), paired AS (
    SELECT c.symbol, c.ts, c.close, r.close AS base FROM closes c JOIN closes r ON r.ts = c.ts AND r.symbol = 'QRSPEN=X'
), steps AS (
    SELECT *, lag(close) OVER w AS before, lag(base) OVER w AS base_before
    FROM paired WINDOW w AS (PARTITION BY symbol ORDER BY ts)
), returns AS (
    SELECT symbol, close / before - 1 AS x, base / base_before - 1 AS y FROM steps WHERE before <> 0 AND base_before <> 0
), stats AS (
    SELECT symbol, count(*) AS n, CASE WHEN min(x) <> max(x) AND min(y) <> max(y) THEN corr(x, y) END AS correlation,
           CASE WHEN min(y) <> max(y) THEN covar_pop(x, y) / var_pop(y) END AS beta
    FROM returns GROUP BY symbol
)
SELECT symbol, coalesce(n, 0) AS n, correlation, beta FROM instrument_list LEFT JOIN stats USING (symbol)
WHERE symbol <> 'QRSPEN=X'
