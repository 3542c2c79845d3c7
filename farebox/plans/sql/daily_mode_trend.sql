-- Daily journeys per cleaned mode with a trailing seven-calendar-day mean.
WITH cleaned AS (
    SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS date,
           CASE upper(regexp_replace(transport_mode, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
               WHEN 'UNDERGROUND' THEN 'Underground' WHEN 'BUS' THEN 'Bus'
               WHEN 'DLR' THEN 'DLR' WHEN 'OVERGROUND' THEN 'Overground'
               ELSE regexp_replace(transport_mode, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') END
               AS transport_mode
    FROM journeys WHERE "timestamp" IS NOT NULL
), daily AS (
    SELECT date, transport_mode, count(*) AS journey_count FROM cleaned GROUP BY ALL
)
SELECT a.date, a.transport_mode, a.journey_count,
       (SELECT sum(b.journey_count) FROM daily b
        WHERE b.transport_mode IS NOT DISTINCT FROM a.transport_mode
          AND b.date BETWEEN a.date - 6 AND a.date) / 7.0 AS avg_7d
FROM daily a
