-- Nested average documents stacked into sparse rows across their three sections.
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
)
SELECT load_id, CAST(row_number() OVER (PARTITION BY load_id ORDER BY sec, i) AS INTEGER) AS pos,
       tipo, moneda, operacion, compra, venta, promedio_ponderado, minimo, maximo
FROM rows
