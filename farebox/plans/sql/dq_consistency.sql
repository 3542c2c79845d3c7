-- Percentage of journey rows meeting each business rule.
SELECT 'valid_journey_time_consistency' AS metric,
       100.0::DOUBLE * count_if(journey_duration > 0) / nullif(count(*), 0) AS value FROM journeys
UNION ALL
SELECT 'valid_passenger_count_consistency',
       100.0::DOUBLE * count_if(passenger_count > 0) / nullif(count(*), 0) FROM journeys
