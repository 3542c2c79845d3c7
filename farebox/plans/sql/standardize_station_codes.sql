-- Reference station code of both journey ends, matched on trimmed upper-cased names.
WITH s AS (
    SELECT upper(regexp_replace(station_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS k, station_code
    FROM stations
)
SELECT j.journey_id, j.station_start, j.station_end, so.station_code AS start_code,
       sd.station_code AS end_code
FROM journeys j
LEFT JOIN s so ON upper(regexp_replace(j.station_start, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) = so.k
LEFT JOIN s sd ON upper(regexp_replace(j.station_end, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) = sd.k
