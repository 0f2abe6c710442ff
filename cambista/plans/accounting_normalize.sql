-- Every accounting row typed, with validity and reason.
WITH acc AS (
    SELECT load_id, feed, fecha_publicada, pais, moneda, generated_utc, source_used,
           CASE WHEN regexp_full_match(fecha_publicada, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(fecha_publicada, '%d/%m/%Y') AS DATE) END AS fecha_iso, CASE WHEN regexp_full_match(trim(tc), '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(trim(tc) AS DECIMAL(18,6))
                WHEN regexp_full_match(trim(tc), '-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+')
                     AND TRY_CAST(TRY_CAST(trim(tc) AS DECIMAL(18,6)) AS DOUBLE) = TRY_CAST(trim(tc) AS DOUBLE)
                     THEN TRY_CAST(trim(tc) AS DECIMAL(18,6)) END AS tc_value
    FROM accounting_raw
)
SELECT load_id, pais, moneda, fecha_iso, tc_value AS tc,
       fecha_iso IS NOT NULL AND tc_value IS NOT NULL AS valid,
       CASE WHEN fecha_iso IS NULL THEN 'bad_date' WHEN tc_value IS NULL THEN 'bad_rate' END AS reason
FROM acc
