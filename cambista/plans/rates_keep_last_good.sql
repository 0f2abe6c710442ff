-- The standing load per feed and date by start time, with its valid rows and the good loads.
WITH acc AS (
    SELECT load_id, feed, fecha_publicada, pais, moneda, generated_utc, source_used,
           CASE WHEN regexp_full_match(fecha_publicada, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(fecha_publicada, '%d/%m/%Y') AS DATE) END AS fecha_iso, CASE WHEN regexp_full_match(trim(tc), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(tc) AS DECIMAL(18,6))
                WHEN regexp_full_match(trim(tc), '-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+')
                     AND TRY_CAST(TRY_CAST(trim(tc) AS DECIMAL(18,6)) AS DOUBLE) = TRY_CAST(trim(tc) AS DOUBLE)
                     THEN TRY_CAST(trim(tc) AS DECIMAL(18,6)) END AS tc_value
    FROM accounting_raw
), avg AS (
    SELECT load_id, line_no, feed, generated_utc, fecha_publicada, tipo, moneda, operacion,
           CASE WHEN regexp_full_match(fecha_publicada, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(fecha_publicada, '%d/%m/%Y') AS DATE) END AS fecha_iso,
           CASE WHEN NOT (compra IS NULL OR trim(compra) = '') THEN CASE WHEN regexp_full_match(trim(compra), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(compra) AS DECIMAL(18,6)) END END AS compra_value,
           CASE WHEN NOT (venta IS NULL OR trim(venta) = '') THEN CASE WHEN regexp_full_match(trim(venta), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(venta) AS DECIMAL(18,6)) END END AS venta_value,
           CASE WHEN NOT (promedio_ponderado IS NULL OR trim(promedio_ponderado) = '') THEN CASE WHEN regexp_full_match(trim(promedio_ponderado), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(promedio_ponderado) AS DECIMAL(18,6)) END END AS promedio_ponderado_value,
           CASE WHEN NOT (minimo IS NULL OR trim(minimo) = '') THEN CASE WHEN regexp_full_match(trim(minimo), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(minimo) AS DECIMAL(18,6)) END END AS minimo_value,
           CASE WHEN NOT (maximo IS NULL OR trim(maximo) = '') THEN CASE WHEN regexp_full_match(trim(maximo), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(maximo) AS DECIMAL(18,6)) END END AS maximo_value,
           ((NOT (compra IS NULL OR trim(compra) = '') AND CASE WHEN regexp_full_match(trim(compra), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(compra) AS DECIMAL(18,6)) END IS NULL) OR (NOT (venta IS NULL OR trim(venta) = '') AND CASE WHEN regexp_full_match(trim(venta), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(venta) AS DECIMAL(18,6)) END IS NULL) OR (NOT (promedio_ponderado IS NULL OR trim(promedio_ponderado) = '') AND CASE WHEN regexp_full_match(trim(promedio_ponderado), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(promedio_ponderado) AS DECIMAL(18,6)) END IS NULL) OR (NOT (minimo IS NULL OR trim(minimo) = '') AND CASE WHEN regexp_full_match(trim(minimo), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(minimo) AS DECIMAL(18,6)) END IS NULL) OR (NOT (maximo IS NULL OR trim(maximo) = '') AND CASE WHEN regexp_full_match(trim(maximo), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(maximo) AS DECIMAL(18,6)) END IS NULL)) AS bad_number
    FROM average_raw
), good AS (
    SELECT load_id, feed, fecha_iso, count(*) AS n_rows FROM (
        SELECT load_id, feed, fecha_iso FROM acc WHERE fecha_iso IS NOT NULL AND tc_value IS NOT NULL
        UNION ALL
        SELECT load_id, feed, fecha_iso FROM avg WHERE fecha_iso IS NOT NULL AND NOT bad_number
    ) GROUP BY ALL
)
SELECT g.feed, g.fecha_iso, arg_max(g.load_id, (l.started_utc, g.load_id)) AS load_id,
       arg_max(g.n_rows, (l.started_utc, g.load_id)) AS n_rows, count(*) AS n_loads
FROM good g JOIN rate_loads l USING (load_id)
GROUP BY g.feed, g.fecha_iso
