-- Rows per stored transport mode value, NULL included.
SELECT transport_mode, count(*) AS row_count FROM journeys GROUP BY ALL
