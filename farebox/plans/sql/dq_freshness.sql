-- Minutes from the newest journey to 2024-04-01 00:00 UTC.
SELECT 'data_freshness_minutes' AS metric,
       (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(max("timestamp"))) / 60000000.0
           AS value
FROM journeys
