-- Journey count and passenger total per UTC hour and stored weekday of 2024.
SELECT CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       day_of_week,
       count(*) AS journey_count,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers
FROM journeys
WHERE year = 2024
GROUP BY ALL
