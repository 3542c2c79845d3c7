-- Origin spellings sharing a trimmed, upper-cased form with another spelling.
WITH v AS (
    SELECT station_start, count(*) AS row_count,
           upper(regexp_replace(station_start, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS normal_name
    FROM journeys WHERE station_start IS NOT NULL GROUP BY station_start
)
SELECT normal_name, station_start, row_count
FROM v
WHERE normal_name IN (SELECT normal_name FROM v GROUP BY normal_name HAVING count(*) >= 2)
