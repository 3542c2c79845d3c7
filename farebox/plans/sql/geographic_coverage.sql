-- Share of reference stations per zone named at either end of some journey.
WITH seen AS (
    SELECT DISTINCT upper(regexp_replace(n, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS k
    FROM (SELECT station_start AS n FROM journeys UNION ALL SELECT station_end FROM journeys)
    WHERE n IS NOT NULL
)
SELECT zone, count(*) AS station_count, count(seen.k) AS covered_stations,
       100.0::DOUBLE * count(seen.k) / count(*) AS coverage_pct
FROM stations
LEFT JOIN seen ON upper(regexp_replace(station_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) = seen.k
GROUP BY zone
