-- Per nested average document, whether its flattened rows agree with the typed text rows of the same load.
WITH rows AS (
    SELECT load_id, 0 AS sec, i, 'oferta_demanda' AS tipo, e.moneda, NULL AS operacion, e.compra, e.venta,
           NULL::DECIMAL(18,6) AS promedio_ponderado, NULL::DECIMAL(18,6) AS minimo, NULL::DECIMAL(18,6) AS maximo
    FROM average_docs, unnest(oferta_demanda) WITH ORDINALITY AS t(e, i)
    UNION ALL
    SELECT load_id, 1, i, 'mesa_bcr', 'Dólar Federado', e.operacion, NULL, NULL, e.promedio_ponderado, e.minimo, e.maximo
    FROM average_docs, unnest(mesa_bcr) WITH ORDINALITY AS t(e, i)
    UNION ALL
    SELECT load_id, 2, i, 'mercado_profesional', e.moneda, NULL, NULL, NULL, e.promedio_ponderado, NULL, NULL
    FROM average_docs, unnest(mercado_profesional) WITH ORDINALITY AS t(e, i)
), flat AS (
    SELECT load_id, CAST(row_number() OVER (PARTITION BY load_id ORDER BY sec, i) AS INTEGER) AS pos,
           tipo, moneda, operacion, compra, venta, promedio_ponderado, minimo, maximo
    FROM rows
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
), raw AS (
    SELECT load_id, line_no AS pos, tipo, moneda, operacion, compra_value AS compra, venta_value AS venta,
           promedio_ponderado_value AS promedio_ponderado, minimo_value AS minimo, maximo_value AS maximo
    FROM avg WHERE load_id IN (SELECT load_id FROM average_docs)
), pairs AS (
    SELECT coalesce(d.load_id, r.load_id) AS load_id, d.pos IS NOT NULL AS in_doc, r.pos IS NOT NULL AS in_raw,
           d.pos IS NULL OR r.pos IS NULL
           OR d.tipo IS DISTINCT FROM r.tipo OR d.moneda IS DISTINCT FROM r.moneda
           OR d.operacion IS DISTINCT FROM r.operacion OR d.compra IS DISTINCT FROM r.compra
           OR d.venta IS DISTINCT FROM r.venta OR d.promedio_ponderado IS DISTINCT FROM r.promedio_ponderado
           OR d.minimo IS DISTINCT FROM r.minimo OR d.maximo IS DISTINCT FROM r.maximo AS differs
    FROM flat d FULL JOIN raw r ON d.load_id = r.load_id AND d.pos = r.pos
), counts AS (
    SELECT load_id, count(*) FILTER (WHERE in_doc) AS n_doc, count(*) FILTER (WHERE in_raw) AS n_raw,
           count(*) FILTER (WHERE differs) AS n_diff
    FROM pairs GROUP BY load_id
)
SELECT a.load_id, coalesce(c.n_doc, 0) AS n_doc, coalesce(c.n_raw, 0) AS n_raw, coalesce(c.n_diff, 0) AS n_diff,
       coalesce(c.n_diff, 0) = 0 AS agree
FROM average_docs a LEFT JOIN counts c USING (load_id)
