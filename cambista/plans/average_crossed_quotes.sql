-- Archived quotes whose buy rate exceeds the sell rate.
WITH avg AS (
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
)
SELECT feed, fecha_iso, moneda, compra, venta FROM avg_archive
WHERE tipo = 'oferta_demanda' AND compra IS NOT NULL AND venta IS NOT NULL AND compra > venta
