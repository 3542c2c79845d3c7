-- The ten busiest origin-destination pairs of each month, ties included.
WITH counts AS (
    SELECT CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
           CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month,
           station_start, station_end, count(*) AS journey_count
    FROM journeys
    WHERE "timestamp" IS NOT NULL AND station_start IS NOT NULL AND station_end IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY journey_count DESC) AS INTEGER)
               AS pair_rank
    FROM counts
)
SELECT * FROM ranked WHERE pair_rank <= 10
