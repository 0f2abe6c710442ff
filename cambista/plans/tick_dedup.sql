-- The tick table with replays (same seq) removed.
SELECT DISTINCT symbol, ts, seq, close, volume, received_at FROM price_ticks
