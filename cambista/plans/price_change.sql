-- Change, percent and direction for every landed history row, unrounded.
SELECT file_row,
       CASE WHEN previous_close <> 0 THEN price - previous_close END AS change,
       CASE WHEN previous_close <> 0 THEN (price - previous_close) / previous_close * 100 END AS change_pct,
       CASE WHEN previous_close <> 0 AND price - previous_close > 0 THEN 'up'
            WHEN previous_close <> 0 AND price - previous_close < 0 THEN 'down' ELSE 'flat' END AS direction
FROM snapshot_history
