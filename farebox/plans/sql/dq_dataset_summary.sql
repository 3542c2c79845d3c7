-- Row, invalid-row, duplicate-row and missing-cell totals of the journeys.
SELECT count(*) AS total_rows,
       count_if(journey_id IS NULL OR "timestamp" IS NULL OR station_start IS NULL
                OR station_end IS NULL OR coalesce(journey_duration > 0, false) = false
                OR coalesce(passenger_count > 0, false) = false) AS invalid_rows,
       count(journey_id) - count(DISTINCT journey_id) AS duplicate_rows,
       100.0::DOUBLE * sum((journey_id IS NULL)::INT + ("timestamp" IS NULL)::INT
           + (transport_mode IS NULL)::INT + (station_start IS NULL)::INT
           + (station_end IS NULL)::INT + (passenger_count IS NULL)::INT
           + (journey_duration IS NULL)::INT + (fare_amount IS NULL)::INT
           + (is_peak IS NULL)::INT + (day_of_week IS NULL)::INT) / nullif(10.0 * count(*), 0)
           AS missing_cells_pct,
       100.0::DOUBLE * count_if(journey_id IS NOT NULL AND "timestamp" IS NOT NULL
           AND transport_mode IS NOT NULL AND station_start IS NOT NULL
           AND station_end IS NOT NULL AND passenger_count IS NOT NULL
           AND journey_duration IS NOT NULL AND fare_amount IS NOT NULL
           AND is_peak IS NOT NULL AND day_of_week IS NOT NULL) / nullif(count(*), 0)
           AS complete_rows_pct
FROM journeys
