-- Underground journeys of 2024 per origin station, UTC date and hour.
SELECT station_start,
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS journey_count,
       avg(passenger_count) AS avg_passengers
FROM journeys
WHERE transport_mode = 'Underground' AND year = 2024
GROUP BY ALL
