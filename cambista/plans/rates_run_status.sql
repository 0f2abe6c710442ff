-- Per feed, the outcome of its last load by start time: ok with archived row counts, or a warning.
WITH acc AS (
    SELECT load_id, feed, fecha_publicada, pais, moneda, generated_utc, source_used,
           CASE WHEN regexp_full_match(fecha_publicada, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(fecha_publicada, '%d/%m/%Y') AS DATE) END AS fecha_iso, CASE WHEN regexp_full_match(trim(tc), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(tc) AS DECIMAL(18,6)) END AS tc_value
    FROM accounting_raw
), acc_valid AS (
    SELECT * FROM acc WHERE fecha_iso IS NOT NULL AND tc_value IS NOT NULL
), acc_current AS (
    SELECT * FROM acc_valid
    QUALIFY rank() OVER (PARTITION BY feed, fecha_iso ORDER BY generated_utc DESC, load_id DESC) = 1
), acc_archive AS (
    SELECT feed, fecha_iso, fecha_publicada, pais, moneda, tc_value AS tc,
           CAST(row_number() OVER (PARTITION BY feed, fecha_iso ORDER BY pais, moneda) AS INTEGER) AS pos,
           load_id, generated_utc, source_used
    FROM acc_current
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
), avg_valid AS (
    SELECT * FROM avg WHERE fecha_iso IS NOT NULL AND NOT bad_number
), avg_current AS (
    SELECT * FROM avg_valid
    QUALIFY rank() OVER (PARTITION BY feed, fecha_iso ORDER BY generated_utc DESC, load_id DESC) = 1
), avg_archive AS (
    SELECT feed, fecha_iso, line_no AS pos, fecha_publicada, tipo, moneda, operacion,
           compra_value AS compra, venta_value AS venta, promedio_ponderado_value AS promedio_ponderado, minimo_value AS minimo, maximo_value AS maximo, load_id, generated_utc
    FROM avg_current
), good AS (
    SELECT DISTINCT load_id, fecha_iso FROM acc_valid
    UNION SELECT DISTINCT load_id, fecha_iso FROM avg_valid
), last_load AS (
    SELECT * FROM rate_loads
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY started_utc DESC, load_id DESC) = 1
), acc_counts AS (
    SELECT feed, fecha_iso, count(*) AS filas FROM acc_archive GROUP BY ALL
), avg_counts AS (
    SELECT feed, fecha_iso,
           count(*) FILTER (WHERE tipo = 'oferta_demanda') AS od,
           count(*) FILTER (WHERE tipo = 'mesa_bcr') AS mb,
           count(*) FILTER (WHERE tipo = 'mercado_profesional') AS mp
    FROM avg_archive GROUP BY ALL
)
SELECT l.feed, g.fecha_iso IS NOT NULL AS ok,
       CASE WHEN g.fecha_iso IS NULL
                 THEN 'WARNING: No se pudo actualizar hoy. Se conserva data previa. Detalle: ' || coalesce(l.error, 'No se parsearon filas de TC')
            WHEN l.kind = 'average'
                 THEN 'OK | source=' || l.source_used || ' | fecha=' || strftime(g.fecha_iso, '%d/%m/%Y')
                      || ' | oferta_demanda=' || coalesce(v.od, 0) || ' | mesa_bcr=' || coalesce(v.mb, 0)
                      || ' | mercado_profesional=' || coalesce(v.mp, 0)
            ELSE 'OK | source=' || l.source_used || ' | fecha=' || strftime(g.fecha_iso, '%d/%m/%Y')
                 || ' | filas=' || coalesce(a.filas, 0) END AS message,
       l.source_used AS source, l.started_utc AS generated_utc
FROM last_load l
LEFT JOIN good g ON g.load_id = l.load_id
LEFT JOIN acc_counts a ON a.feed = l.feed AND a.fecha_iso = g.fecha_iso
LEFT JOIN avg_counts v ON v.feed = l.feed AND v.fecha_iso = g.fecha_iso
