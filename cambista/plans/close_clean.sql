-- Valid tick prices as numbers, one row per arrival number.
SELECT DISTINCT symbol, ts, seq, CAST(trim(close) AS DOUBLE) AS close
FROM price_ticks
WHERE regexp_full_match(trim(close), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(close) AS DOUBLE))
