-- 15-minute bars whose close differs once ticks arriving over an hour late count.
WITH v AS (
    SELECT DISTINCT symbol, ts, seq, CAST(trim(close) AS DOUBLE) AS close,
           received_at - ts > INTERVAL 1 HOUR AS late
    FROM price_ticks WHERE regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(close) AS DOUBLE))
), b AS (
    SELECT symbol, make_timestamp(epoch_us(ts) // 900000000 * 900000000) AS b, ts, seq, close, late FROM v
), full_bar AS (
    SELECT symbol, b, close AS full_close FROM b
    QUALIFY row_number() OVER (PARTITION BY symbol, b ORDER BY ts DESC, seq DESC) = 1
), on_time AS (
    SELECT symbol, b, close AS on_time_close FROM b WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY symbol, b ORDER BY ts DESC, seq DESC) = 1
)
SELECT f.symbol, f.b AS ts, o.on_time_close, f.full_close
FROM full_bar f LEFT JOIN on_time o USING (symbol, b)
WHERE o.on_time_close IS DISTINCT FROM f.full_close
