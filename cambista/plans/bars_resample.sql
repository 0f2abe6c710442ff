-- Closing bars per symbol and UTC bucket at 15 minutes and 1 day from valid ticks.
WITH v AS (
    SELECT DISTINCT symbol, ts, seq, CAST(trim(close) AS DOUBLE) AS close
    FROM price_ticks WHERE regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(close) AS DOUBLE))
), buckets AS (
    SELECT '15m' AS "interval", symbol, make_timestamp(epoch_us(ts) // 900000000 * 900000000) AS b, ts, seq, close FROM v
    UNION ALL
    SELECT '1d', symbol, make_timestamp(epoch_us(ts) // 86400000000 * 86400000000), ts, seq, close FROM v
)
SELECT symbol, "interval", b AS ts, seq, close, count(*) OVER (PARTITION BY "interval", symbol, b) AS n_ticks
FROM buckets
QUALIFY row_number() OVER (PARTITION BY "interval", symbol, b ORDER BY ts DESC, seq DESC) = 1
