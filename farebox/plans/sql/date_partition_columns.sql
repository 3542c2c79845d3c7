-- UTC year, month and day of each journey's timestamp.
SELECT journey_id, "timestamp",
       CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM journeys
