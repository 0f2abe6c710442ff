-- Scheduled 15-minute runs between the first and last landed run with no history row.
WITH runs AS (
    SELECT DISTINCT CAST(TRY_CAST(snapshot_time_utc AS TIMESTAMPTZ) AS TIMESTAMP) AS run_time
    FROM snapshot_history WHERE TRY_CAST(snapshot_time_utc AS TIMESTAMPTZ) IS NOT NULL
), grid AS (
    SELECT unnest(generate_series(min(run_time), max(run_time), INTERVAL 15 MINUTE)) AS run_time FROM runs
)
SELECT run_time FROM grid WHERE run_time NOT IN (SELECT run_time FROM runs)
