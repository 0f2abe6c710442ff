-- Day-over-day move of each average feed's fixing rate between consecutive archived dates.
WITH avg AS (
    SELECT load_id, line_no, feed, generated_utc, fecha_publicada, tipo,
           CASE WHEN regexp_full_match(fecha_publicada, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(fecha_publicada, '%d/%m/%Y') AS DATE) END AS fecha_iso,
           CASE WHEN NOT (promedio_ponderado IS NULL OR trim(promedio_ponderado) = '')
                THEN CASE WHEN regexp_full_match(trim(promedio_ponderado), '-?[0-9]+(\.[0-9]{1,6})?')
                          THEN TRY_CAST(trim(promedio_ponderado) AS DECIMAL(18,6)) END END AS pp,
           (NOT (compra IS NULL OR trim(compra) = '') AND NOT coalesce(regexp_full_match(trim(compra), '-?[0-9]+(\.[0-9]{1,6})?'), false))
        OR (NOT (venta IS NULL OR trim(venta) = '') AND NOT coalesce(regexp_full_match(trim(venta), '-?[0-9]+(\.[0-9]{1,6})?'), false))
        OR (NOT (promedio_ponderado IS NULL OR trim(promedio_ponderado) = '') AND NOT coalesce(regexp_full_match(trim(promedio_ponderado), '-?[0-9]+(\.[0-9]{1,6})?'), false))
        OR (NOT (minimo IS NULL OR trim(minimo) = '') AND NOT coalesce(regexp_full_match(trim(minimo), '-?[0-9]+(\.[0-9]{1,6})?'), false))
        OR (NOT (maximo IS NULL OR trim(maximo) = '') AND NOT coalesce(regexp_full_match(trim(maximo), '-?[0-9]+(\.[0-9]{1,6})?'), false)) AS bad_number
    FROM average_raw
), current AS (
    SELECT * FROM avg WHERE fecha_iso IS NOT NULL AND NOT bad_number
    QUALIFY rank() OVER (PARTITION BY feed, fecha_iso ORDER BY generated_utc DESC, load_id DESC) = 1
), fixing AS (
    SELECT feed, fecha_iso, arg_min(pp, line_no) FILTER (WHERE tipo = 'mercado_profesional') AS tc_fix
    FROM current GROUP BY feed, fecha_iso
), moves AS (
    SELECT feed, fecha_iso, lag(fecha_iso) OVER w AS prev_date, tc_fix, lag(tc_fix) OVER w AS prev_tc_fix
    FROM fixing WINDOW w AS (PARTITION BY feed ORDER BY fecha_iso)
)
SELECT feed, fecha_iso, prev_date, tc_fix, prev_tc_fix, CAST(tc_fix - prev_tc_fix AS DECIMAL(18,6)) AS change,
       CASE WHEN prev_tc_fix <> 0 THEN CAST(tc_fix - prev_tc_fix AS DOUBLE) / CAST(prev_tc_fix AS DOUBLE) * 100 END AS change_pct
FROM moves WHERE prev_date IS NOT NULL
