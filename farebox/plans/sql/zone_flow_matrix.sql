-- Journeys and passengers between origin and destination fare zones.
WITH s AS (
    SELECT upper(regexp_replace(station_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS k, zone
    FROM stations
)
SELECT so.zone AS origin_zone, sd.zone AS destination_zone, count(*) AS journey_count,
       CAST(sum(j.passenger_count) AS BIGINT) AS total_passengers
FROM journeys j
LEFT JOIN s so ON upper(regexp_replace(j.station_start, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) = so.k
LEFT JOIN s sd ON upper(regexp_replace(j.station_end, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) = sd.k
GROUP BY ALL
