-- Journey count and mean passengers per stored mode and UTC hour of 2024.
SELECT transport_mode,
       CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       count(*) AS journey_count,
       avg(passenger_count) AS avg_passengers
FROM journeys
WHERE year = 2024
GROUP BY ALL
