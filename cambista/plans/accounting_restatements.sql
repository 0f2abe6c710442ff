-- What each republication of a date changed against the good load before it.
WITH acc AS (
    SELECT load_id, feed, fecha_publicada, pais, moneda, generated_utc, source_used,
           CASE WHEN regexp_full_match(fecha_publicada, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(fecha_publicada, '%d/%m/%Y') AS DATE) END AS fecha_iso, CASE WHEN regexp_full_match(trim(tc), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(tc) AS DECIMAL(18,6)) END AS tc_value
    FROM accounting_raw
), acc_valid AS (
    SELECT * FROM acc WHERE fecha_iso IS NOT NULL AND tc_value IS NOT NULL
), loads AS (
    SELECT feed, fecha_iso, load_id,
           lag(load_id) OVER (PARTITION BY feed, fecha_iso ORDER BY max(generated_utc), load_id) AS prev_load_id
    FROM acc_valid GROUP BY feed, fecha_iso, load_id
), later AS (
    SELECT l.*, pais, moneda, tc_value FROM loads l JOIN acc_valid v USING (feed, fecha_iso, load_id)
    WHERE prev_load_id IS NOT NULL
), earlier AS (
    SELECT l.*, pais, moneda, tc_value FROM loads l
    JOIN acc_valid v ON v.feed = l.feed AND v.fecha_iso = l.fecha_iso AND v.load_id = l.prev_load_id
)
SELECT feed, fecha_iso, load_id, pais, moneda, prev_load_id,
       CASE WHEN e.tc_value IS NULL THEN 'added' WHEN n.tc_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.tc_value AS old_tc, n.tc_value AS new_tc
FROM later n FULL JOIN earlier e USING (feed, fecha_iso, load_id, prev_load_id, pais, moneda)
WHERE e.tc_value IS DISTINCT FROM n.tc_value
