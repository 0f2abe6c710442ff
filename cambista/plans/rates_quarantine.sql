-- Raw rows of both feeds that fail typing, with their reason.
WITH acc AS (
    SELECT load_id, feed, fecha_publicada, pais, moneda,
           CASE WHEN regexp_full_match(fecha_publicada, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(fecha_publicada, '%d/%m/%Y') AS DATE) END AS fecha_iso,
           CASE WHEN regexp_full_match(trim(tc), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(tc) AS DECIMAL(18,6))
                WHEN regexp_full_match(trim(tc), '-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+')
                     AND TRY_CAST(TRY_CAST(trim(tc) AS DECIMAL(18,6)) AS DOUBLE) = TRY_CAST(trim(tc) AS DOUBLE)
                     THEN TRY_CAST(trim(tc) AS DECIMAL(18,6)) END AS tc_value
    FROM accounting_raw
),
num AS (
    -- A measure is bad when it is present (not blank) but not a plain decimal.
    SELECT load_id, line_no, feed, fecha_publicada, moneda,
           CASE WHEN regexp_full_match(fecha_publicada, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(fecha_publicada, '%d/%m/%Y') AS DATE) END AS fecha_iso,
           list_bool_or(list_transform([compra, venta, promedio_ponderado, minimo, maximo],
               lambda x: NOT (x IS NULL OR trim(x) = '')
                    AND (NOT regexp_full_match(trim(x), '-?[0-9]+(\.[0-9]{1,6})?')
                         OR TRY_CAST(trim(x) AS DECIMAL(18,6)) IS NULL))) AS bad_number
    FROM average_raw
)
SELECT 'accounting' AS kind, load_id, CAST(NULL AS INTEGER) AS line_no, pais, moneda, feed, fecha_publicada,
       CASE WHEN fecha_iso IS NULL THEN 'bad_date' ELSE 'bad_rate' END AS reason
FROM acc
WHERE fecha_iso IS NULL OR tc_value IS NULL
UNION ALL
SELECT 'average' AS kind, load_id, line_no, CAST(NULL AS VARCHAR) AS pais, moneda, feed, fecha_publicada,
       CASE WHEN fecha_iso IS NULL THEN 'bad_date' ELSE 'bad_number' END AS reason
FROM num
WHERE fecha_iso IS NULL OR bad_number
