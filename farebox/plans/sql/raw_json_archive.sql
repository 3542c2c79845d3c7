-- Archived status records with their UTC date partitions.
WITH ok AS (SELECT * FROM status_polls WHERE http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'ARRAY'), arrays AS (SELECT poll_id, requested_at, from_json(body, '[{"id":"VARCHAR","name":"VARCHAR","lineStatuses":[{"statusSeverityDescription":"VARCHAR","reason":"VARCHAR"}]}]') AS arr FROM ok), entries AS (SELECT poll_id, requested_at, unnest(arr) AS e, CAST(unnest(range(len(arr))) AS INTEGER) AS entry_index FROM arrays), records AS (SELECT poll_id, entry_index, e.id AS line_id, e.name AS line_name, e.lineStatuses[1].statusSeverityDescription AS status, e.lineStatuses[1].reason AS reason, requested_at AS "timestamp" FROM entries)
SELECT line_id, line_name, status, reason, strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp", CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month, CAST(day("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS day FROM records
