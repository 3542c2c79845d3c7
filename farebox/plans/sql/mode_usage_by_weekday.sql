-- Journeys, passengers and mean fare per stored mode and weekday of 2024.
SELECT transport_mode, day_of_week,
       count(*) AS total_journeys,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       CAST(avg(fare_amount) AS DECIMAL(14, 6)) AS avg_fare
FROM journeys
WHERE year = 2024
GROUP BY ALL
ORDER BY day_of_week NULLS LAST, total_journeys DESC, transport_mode NULLS LAST
