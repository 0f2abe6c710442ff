-- The accounting archive: valid rows of the standing load per feed and date.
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
)
SELECT * FROM acc_archive
