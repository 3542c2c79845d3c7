-- Journeys, passengers, mean duration and fares per origin-destination pair.
SELECT station_start, station_end, count(*) AS journey_count,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       avg(journey_duration) AS avg_duration,
       CAST(sum(fare_amount) AS DECIMAL(20, 2)) AS total_fare
FROM journeys
GROUP BY ALL
