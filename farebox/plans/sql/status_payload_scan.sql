-- One row per line entry of every successful poll row.
WITH ok AS (SELECT * FROM status_polls WHERE http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'ARRAY'), arrays AS (SELECT poll_id, requested_at, from_json(body, '[{"id":"VARCHAR","name":"VARCHAR","lineStatuses":[{"statusSeverityDescription":"VARCHAR","reason":"VARCHAR"}]}]') AS arr FROM ok), entries AS (SELECT poll_id, requested_at, unnest(arr) AS e, CAST(unnest(range(len(arr))) AS INTEGER) AS entry_index FROM arrays)
SELECT poll_id, requested_at, entry_index, e.id AS id, e.name AS name, e.lineStatuses AS line_statuses FROM entries
