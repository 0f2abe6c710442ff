-- Content hash of every archived publication of both feeds: SHA-256 of the canonical JSON text.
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
),
avg AS (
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
), acc_docs AS (
    SELECT 'accounting' AS kind, feed, fecha_iso,
           '{"fecha_publicada":' || to_json(any_value(fecha_publicada)) || ',"rows":['
           || string_agg('{"pais":' || to_json(pais) || ',"moneda":' || to_json(moneda)
                         || ',"tc":' || coalesce(CAST(CAST(tc AS DOUBLE) AS VARCHAR), 'null') || '}', ',' ORDER BY pos)
           || ']}' AS text
    FROM acc_archive GROUP BY feed, fecha_iso
), avg_docs AS (
    SELECT 'average' AS kind, feed, fecha_iso,
           '{"fecha_publicada":' || to_json(any_value(fecha_publicada))
           || ',"oferta_demanda":[' || coalesce(string_agg(
                  '{"moneda":' || coalesce(to_json(moneda), 'null')
                  || ',"compra":' || coalesce(CAST(CAST(compra AS DOUBLE) AS VARCHAR), 'null')
                  || ',"venta":' || coalesce(CAST(CAST(venta AS DOUBLE) AS VARCHAR), 'null') || '}', ',' ORDER BY pos)
                  FILTER (WHERE tipo = 'oferta_demanda'), '')
           || '],"mesa_bcr":[' || coalesce(string_agg(
                  '{"operacion":' || coalesce(to_json(operacion), 'null')
                  || ',"promedio_ponderado":' || coalesce(CAST(CAST(promedio_ponderado AS DOUBLE) AS VARCHAR), 'null')
                  || ',"minimo":' || coalesce(CAST(CAST(minimo AS DOUBLE) AS VARCHAR), 'null')
                  || ',"maximo":' || coalesce(CAST(CAST(maximo AS DOUBLE) AS VARCHAR), 'null') || '}', ',' ORDER BY pos)
                  FILTER (WHERE tipo = 'mesa_bcr'), '')
           || '],"mercado_profesional":[' || coalesce(string_agg(
                  '{"moneda":' || coalesce(to_json(moneda), 'null')
                  || ',"promedio_ponderado":' || coalesce(CAST(CAST(promedio_ponderado AS DOUBLE) AS VARCHAR), 'null') || '}',
                  ',' ORDER BY pos)
                  FILTER (WHERE tipo = 'mercado_profesional'), '')
           || ']}' AS text
    FROM avg_archive GROUP BY feed, fecha_iso
)
SELECT kind, feed, fecha_iso, sha256(text) AS hash FROM acc_docs
UNION ALL
SELECT kind, feed, fecha_iso, sha256(text) AS hash FROM avg_docs
