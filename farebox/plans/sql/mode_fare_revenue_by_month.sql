-- Monthly journeys, fare total and mean fare per cleaned mode.
WITH cleaned AS (
    SELECT CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
           CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month,
           CASE upper(regexp_replace(transport_mode, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
               WHEN 'UNDERGROUND' THEN 'Underground' WHEN 'BUS' THEN 'Bus'
               WHEN 'DLR' THEN 'DLR' WHEN 'OVERGROUND' THEN 'Overground'
               ELSE regexp_replace(transport_mode, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') END
               AS transport_mode,
           fare_amount
    FROM journeys WHERE "timestamp" IS NOT NULL
)
SELECT year, month, transport_mode, count(*) AS journeys,
       CAST(sum(fare_amount) AS DECIMAL(20, 2)) AS fare_total,
       CAST(avg(fare_amount) AS DECIMAL(14, 6)) AS avg_fare
FROM cleaned
GROUP BY ALL
