-- Observed transport modes against the four expected ones.
WITH observed AS (
    SELECT transport_mode, count(*) AS row_count FROM journeys GROUP BY ALL
), expected(transport_mode) AS (
    VALUES ('Underground'), ('Bus'), ('DLR'), ('Overground')
)
SELECT coalesce(e.transport_mode, o.transport_mode) AS transport_mode,
       coalesce(o.row_count, 0) AS row_count,
       CASE WHEN e.transport_mode IS NULL THEN 'unexpected'
            WHEN o.row_count IS NULL THEN 'missing' ELSE 'present' END AS coverage
FROM observed o FULL OUTER JOIN expected e ON o.transport_mode = e.transport_mode
