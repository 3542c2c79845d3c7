-- Status change events per line in event-time order.
WITH dm AS (SELECT DISTINCT ON (shard_id, sequence_number) *, CASE WHEN json_valid(data) THEN data ELSE 'null' END AS jd FROM status_messages), decoded AS (SELECT sequence_number, shard_id, partition_key, arrival_time, data, jd->>'line_id' AS line_id, jd->>'line_name' AS line_name, jd->>'status' AS status, jd->>'reason' AS reason, TRY_CAST(CASE WHEN json_type(jd) = 'OBJECT' THEN jd->>'timestamp' END AS TIMESTAMP) AT TIME ZONE 'UTC' AS event_time FROM dm WHERE json_type(jd) = 'OBJECT' AND regexp_matches(CASE WHEN json_type(jd) = 'OBJECT' THEN jd->>'timestamp' END, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')), recs AS (SELECT DISTINCT line_id, event_time, status FROM decoded WHERE line_id IS NOT NULL AND status IS NOT NULL), ordered AS (SELECT *, lag(status) OVER (PARTITION BY line_id ORDER BY event_time, status) AS previous_status FROM recs)
SELECT line_id, event_time, previous_status, status FROM ordered WHERE previous_status IS NOT NULL AND previous_status <> status
