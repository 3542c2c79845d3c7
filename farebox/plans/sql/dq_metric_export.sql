-- The eight quality metrics with namespace and unit.
WITH m AS (
    SELECT count(*) AS n,
           count(journey_id) AS id_n, count("timestamp") AS ts_n,
           count(station_start) AS start_n, count(station_end) AS end_n,
           count(DISTINCT journey_id) + max(CASE WHEN journey_id IS NULL THEN 1 ELSE 0 END) AS ids,
           max("timestamp") AS newest,
           count_if(journey_duration > 0) AS dur_ok, count_if(passenger_count > 0) AS pax_ok
    FROM journeys
), metrics AS (
    SELECT 'journey_id_completeness' AS metric, 100.0::DOUBLE * id_n / nullif(n, 0) AS value FROM m
    UNION ALL SELECT 'timestamp_completeness', 100.0::DOUBLE * ts_n / nullif(n, 0) FROM m
    UNION ALL SELECT 'station_start_completeness', 100.0::DOUBLE * start_n / nullif(n, 0) FROM m
    UNION ALL SELECT 'station_end_completeness', 100.0::DOUBLE * end_n / nullif(n, 0) FROM m
    UNION ALL SELECT 'uniqueness_score', 100.0::DOUBLE * ids / nullif(n, 0) FROM m
    UNION ALL SELECT 'data_freshness_minutes',
        (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(newest)) / 60000000.0 FROM m
    UNION ALL SELECT 'valid_journey_time_consistency', 100.0::DOUBLE * dur_ok / nullif(n, 0) FROM m
    UNION ALL SELECT 'valid_passenger_count_consistency', 100.0::DOUBLE * pax_ok / nullif(n, 0) FROM m
)
SELECT 'Transit/DataQuality' AS namespace, metric, value,
       CASE WHEN metric LIKE '%completeness%' OR metric LIKE '%score%' THEN 'Percent' ELSE 'None' END
           AS unit
FROM metrics
