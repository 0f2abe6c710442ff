-- Risers, fallers, mean move, best and worst instrument per day and category.
WITH latest AS (
    SELECT * FROM price_bars WHERE "interval" = '1d'
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, seq DESC) = 1
), closes AS (
    SELECT symbol, ts, close FROM latest WHERE close IS NOT NULL AND isfinite(close)
), moved AS (
    SELECT c.ts, category, ordinal, c.symbol, close, lag(close) OVER (PARTITION BY c.symbol ORDER BY c.ts) AS before
    FROM closes c JOIN instrument_list i ON i.symbol = c.symbol
), pct AS (
    SELECT *, CASE WHEN before <> 0 THEN close - before END AS change, CASE WHEN before <> 0 THEN (close - before) / before * 100 END AS change_pct
    FROM moved
)
SELECT ts, category, count(*) AS n, count(*) FILTER (WHERE change > 0) AS n_up, count(*) FILTER (WHERE change < 0) AS n_down,
       count(*) FILTER (WHERE change IS NULL OR change = 0) AS n_flat, avg(change_pct) AS mean_change_pct,
       arg_max(symbol, (change_pct, -ordinal)) FILTER (WHERE change_pct IS NOT NULL) AS best_symbol,
       arg_min(symbol, (change_pct, ordinal)) FILTER (WHERE change_pct IS NOT NULL) AS worst_symbol
FROM pct GROUP BY ts, category
