-- The journey lake after merging change records: applied rows with a timestamp, by UTC day.
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM journey_changes),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY journey_id ORDER BY change_seq DESC) AS rn
        FROM c WHERE journey_id IS NOT NULL) WHERE rn = 1
), applied AS (
    SELECT journey_id, "timestamp", transport_mode, station_start, station_end, passenger_count,
           journey_duration, fare_amount, is_peak, day_of_week
    FROM journeys j
    WHERE j.journey_id IS NULL OR j.journey_id NOT IN (SELECT journey_id FROM latest)
    UNION ALL
    SELECT journey_id, "timestamp", transport_mode, station_start, station_end, passenger_count,
           journey_duration, fare_amount, is_peak, day_of_week
    FROM latest WHERE op IN ('I', 'U')
)
SELECT *, CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM applied WHERE "timestamp" IS NOT NULL
