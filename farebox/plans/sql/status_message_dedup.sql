-- Distinct status messages with first arrival and copy count.
SELECT partition_key, data, min(arrival_time) AS first_arrival, count(*) AS copies FROM status_messages GROUP BY ALL
