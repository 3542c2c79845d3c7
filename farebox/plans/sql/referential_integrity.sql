-- Journey station names with no reference station, per checked column.
WITH keys AS (
    SELECT DISTINCT upper(regexp_replace(station_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS k
    FROM stations
), names AS (
    SELECT 'station_start' AS column_name, station_start AS station_name, count(*) AS row_count
    FROM journeys WHERE station_start IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'station_end', station_end, count(*)
    FROM journeys WHERE station_end IS NOT NULL GROUP BY ALL
)
SELECT column_name, station_name, row_count
FROM names
WHERE upper(regexp_replace(station_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) NOT IN (SELECT k FROM keys)
