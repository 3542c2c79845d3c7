-- Completeness, uniqueness and consistency per stored day.
WITH d AS (
    SELECT year, month, day, count(*) AS n,
           count(journey_id) AS id_n, count("timestamp") AS ts_n,
           count(station_start) AS start_n, count(station_end) AS end_n,
           count(DISTINCT journey_id) + max(CASE WHEN journey_id IS NULL THEN 1 ELSE 0 END) AS ids,
           count_if(journey_duration > 0) AS dur_ok, count_if(passenger_count > 0) AS pax_ok
    FROM journeys
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    GROUP BY year, month, day
)
SELECT year, month, day, 'journey_id_completeness' AS metric, 100.0::DOUBLE * id_n / n AS value, n AS row_count FROM d
UNION ALL SELECT year, month, day, 'timestamp_completeness', 100.0::DOUBLE * ts_n / n, n FROM d
UNION ALL SELECT year, month, day, 'station_start_completeness', 100.0::DOUBLE * start_n / n, n FROM d
UNION ALL SELECT year, month, day, 'station_end_completeness', 100.0::DOUBLE * end_n / n, n FROM d
UNION ALL SELECT year, month, day, 'uniqueness_score', 100.0::DOUBLE * ids / n, n FROM d
UNION ALL SELECT year, month, day, 'valid_journey_time_consistency', 100.0::DOUBLE * dur_ok / n, n FROM d
UNION ALL SELECT year, month, day, 'valid_passenger_count_consistency', 100.0::DOUBLE * pax_ok / n, n FROM d
