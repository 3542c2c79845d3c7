-- Stored weekday, peak flag and date parts checked against the UTC timestamp.
WITH j AS (
    SELECT *, "timestamp" AT TIME ZONE 'UTC' AS ts FROM journeys WHERE "timestamp" IS NOT NULL
)
SELECT 'day_of_week' AS check_name,
       count_if(day_of_week IS NOT NULL) AS checked_rows,
       count_if(day_of_week IS NOT NULL AND day_of_week <> isodow(ts)) AS mismatched_rows,
       count_if(day_of_week IS NULL) AS null_rows
FROM j
UNION ALL
SELECT 'is_peak', count_if(is_peak IS NOT NULL),
       count_if(is_peak IS NOT NULL AND is_peak <> (isodow(ts) <= 5 AND hour(ts) IN (7, 8, 9, 16, 17, 18))),
       count_if(is_peak IS NULL)
FROM j
UNION ALL
SELECT 'date_parts',
       count_if(year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL),
       count_if(year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
                AND (year <> year(ts) OR month <> month(ts) OR day <> day(ts))),
       count_if(year IS NULL OR month IS NULL OR day IS NULL)
FROM j
