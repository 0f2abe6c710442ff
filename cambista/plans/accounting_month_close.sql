-- Month-end and average accounting rate per currency, over the rates in force each day.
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
), named AS (
    SELECT feed, fecha_iso, nfc_normalize(regexp_replace(pais, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')) AS pais,
           nfc_normalize(regexp_replace(moneda, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')) AS moneda, tc, pos
    FROM acc_archive
), pairs AS (
    SELECT feed, fecha_iso, pais, moneda, arg_max(tc, pos) AS tc FROM named GROUP BY ALL
), days AS (
    SELECT feed, CAST(unnest(generate_series(min(fecha_iso), max(fecha_iso), INTERVAL 1 DAY)) AS DATE) AS date
    FROM acc_archive GROUP BY feed
), in_force AS (
    SELECT d.feed, d.date, p.pais, p.moneda, arg_max(p.tc, p.fecha_iso) AS tc, max(p.fecha_iso) AS rate_date,
           CAST(date_diff('day', max(p.fecha_iso), d.date) AS INTEGER) AS age_days
    FROM days d JOIN pairs p ON p.feed = d.feed AND p.fecha_iso <= d.date
    GROUP BY d.feed, d.date, p.pais, p.moneda
), months AS (
    SELECT feed, CAST(date_trunc('month', date) AS DATE) AS month, pais, moneda, count(*) AS n_days,
           arg_max(tc, date) AS close_tc, arg_max(rate_date, date) AS rate_date, avg(CAST(tc AS DOUBLE)) AS avg_tc
    FROM in_force GROUP BY ALL
), ends AS (
    SELECT feed, max(date) AS feed_end FROM in_force GROUP BY feed
)
SELECT m.*, lag(close_tc) OVER (PARTITION BY m.feed, pais, moneda ORDER BY month) AS prev_close_tc,
       feed_end >= last_day(month) AS final
FROM months m JOIN ends USING (feed)
