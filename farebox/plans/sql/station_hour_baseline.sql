-- Mean Underground journeys per origin-station hour over all years.
WITH groups AS (
    SELECT count(*) AS n
    FROM journeys
    WHERE transport_mode = 'Underground'
    GROUP BY station_start, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE),
             hour("timestamp" AT TIME ZONE 'UTC')
)
SELECT count(*) AS group_count, avg(n) AS mean_journeys, avg(n) * 0.3 AS threshold
FROM groups
