-- Archived accounting dates on which a currency is absent within its first-to-last span (brute force).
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
), dates AS (
    SELECT DISTINCT feed, fecha_iso FROM acc_archive
), spans AS (
    SELECT feed, pais, moneda, min(fecha_iso) AS lo, max(fecha_iso) AS hi FROM acc_archive GROUP BY ALL
)
SELECT s.feed, s.pais, s.moneda, d.fecha_iso,
       (SELECT max(a.fecha_iso) FROM acc_archive a
        WHERE a.feed = s.feed AND a.pais = s.pais AND a.moneda = s.moneda AND a.fecha_iso < d.fecha_iso) AS last_seen,
       (SELECT min(a.fecha_iso) FROM acc_archive a
        WHERE a.feed = s.feed AND a.pais = s.pais AND a.moneda = s.moneda AND a.fecha_iso > d.fecha_iso) AS next_seen
FROM spans s JOIN dates d ON d.feed = s.feed AND d.fecha_iso BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM acc_archive a
                  WHERE a.feed = s.feed AND a.pais = s.pais AND a.moneda = s.moneda AND a.fecha_iso = d.fecha_iso)
