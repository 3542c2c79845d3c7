-- Distinct status polls that cannot be decoded, with the failure kind.
WITH dp AS (SELECT DISTINCT * FROM status_polls)
SELECT poll_id, requested_at, received_at, http_status, CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'malformed_body' END AS failure FROM dp WHERE http_status <> 200 OR NOT (json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'ARRAY')
