-- Runs of empty UTC hours between observed hours, per stored mode.
WITH buckets AS (
    SELECT DISTINCT transport_mode, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS bucket
    FROM journeys
    WHERE "timestamp" IS NOT NULL AND transport_mode IS NOT NULL
), ordered AS (
    SELECT transport_mode, bucket,
           lag(bucket) OVER (PARTITION BY transport_mode ORDER BY bucket) AS prev_bucket
    FROM buckets
)
SELECT transport_mode, prev_bucket + INTERVAL 1 HOUR AS gap_start, bucket AS gap_end,
       CAST(date_diff('hour', prev_bucket, bucket) - 1 AS BIGINT) AS missing_hours
FROM ordered
WHERE bucket - prev_bucket > INTERVAL 1 HOUR
