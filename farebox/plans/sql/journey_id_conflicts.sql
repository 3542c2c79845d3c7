-- Journey ids with several rows and the number of distinct versions among them.
SELECT journey_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count,
       count(*) > 1 AS conflicting
FROM (SELECT journey_id, "timestamp", transport_mode, station_start, station_end,
             passenger_count, journey_duration, fare_amount, is_peak, day_of_week,
             year, month, day, count(*) AS n
      FROM journeys WHERE journey_id IS NOT NULL GROUP BY ALL)
GROUP BY journey_id
HAVING sum(n) > 1
