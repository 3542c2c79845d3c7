-- Rows of the day-partitioned journey table: journeys with a timestamp.
SELECT journey_id, "timestamp", transport_mode, station_start, station_end, passenger_count,
       journey_duration, fare_amount, is_peak, day_of_week,
       CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM journeys WHERE "timestamp" IS NOT NULL
