-- Bars fetched again with a different close (null and NaN count as values).
WITH f AS (SELECT DISTINCT symbol, "interval", ts, seq, close, fetched_at FROM price_bars),
g AS (
    SELECT symbol, "interval", ts, count(*) AS n_fetches,
           count(DISTINCT coalesce(CAST(close AS VARCHAR), 'null')) AS n_closes,
           arg_min(close, (fetched_at, seq)) AS first_close,
           arg_max(close, (fetched_at, seq)) AS last_close
    FROM f GROUP BY ALL
)
SELECT symbol, "interval", ts, n_fetches, first_close, last_close FROM g WHERE n_closes >= 2
