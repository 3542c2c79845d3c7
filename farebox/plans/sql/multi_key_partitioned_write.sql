-- Journeys with a timestamp and the fare zone of their origin station.
WITH s AS (
    SELECT upper(regexp_replace(station_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS k, zone
    FROM stations
)
SELECT j.journey_id, j."timestamp", j.transport_mode, j.station_start, j.station_end,
       j.passenger_count, j.journey_duration, j.fare_amount, j.is_peak, j.day_of_week,
       CAST(year(j."timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(j."timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month,
       j.day, s.zone AS origin_zone
FROM journeys j
LEFT JOIN s ON upper(regexp_replace(j.station_start, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) = s.k
WHERE j."timestamp" IS NOT NULL
