-- Percentage of journey rows with each required column present.
SELECT 'journey_id_completeness' AS metric,
       100.0::DOUBLE * count(journey_id) / nullif(count(*), 0) AS value FROM journeys
UNION ALL
SELECT 'timestamp_completeness', 100.0::DOUBLE * count("timestamp") / nullif(count(*), 0) FROM journeys
UNION ALL
SELECT 'station_start_completeness', 100.0::DOUBLE * count(station_start) / nullif(count(*), 0) FROM journeys
UNION ALL
SELECT 'station_end_completeness', 100.0::DOUBLE * count(station_end) / nullif(count(*), 0) FROM journeys
