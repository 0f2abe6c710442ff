-- Every requested date of every backfill request, weekends included.
SELECT request_id, CAST(d AS DATE) AS date, strftime(CAST(d AS DATE), '%d/%m/%Y') AS requested
FROM backfill_requests, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS t(d)
WHERE start_date <= end_date
