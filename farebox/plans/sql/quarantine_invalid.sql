-- Every journey with the rules it fails, in rule order, and its acceptance.
WITH checked AS (
    SELECT *,
           list_filter([
               CASE WHEN journey_id IS NULL THEN 'missing_journey_id' END,
               CASE WHEN "timestamp" IS NULL THEN 'missing_timestamp' END,
               CASE WHEN station_start IS NULL THEN 'missing_station_start' END,
               CASE WHEN station_end IS NULL THEN 'missing_station_end' END,
               CASE WHEN NOT coalesce(journey_duration > 0, false) THEN 'valid_journey_time' END,
               CASE WHEN NOT coalesce(passenger_count > 0, false) THEN 'valid_passenger_count' END
           ], lambda x: x IS NOT NULL) AS failed_rules
    FROM journeys
)
SELECT *, len(failed_rules) = 0 AS accepted FROM checked
