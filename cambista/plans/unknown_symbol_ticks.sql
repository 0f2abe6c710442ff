-- Tick symbols missing from the catalog, with distinct ticks and time span.
SELECT symbol, count(DISTINCT seq) AS n_ticks, min(ts) AS first_ts, max(ts) AS last_ts
FROM price_ticks
WHERE symbol NOT IN (SELECT symbol FROM instrument_list)
GROUP BY symbol
