-- Runs of one non-good status per line with their start, end and poll count.
WITH dp AS (SELECT DISTINCT * FROM status_polls), ok AS (SELECT * FROM dp WHERE http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'ARRAY'), arrays AS (SELECT poll_id, requested_at, from_json(body, '[{"id":"VARCHAR","name":"VARCHAR","lineStatuses":[{"statusSeverityDescription":"VARCHAR","reason":"VARCHAR"}]}]') AS arr FROM ok), entries AS (SELECT poll_id, requested_at, unnest(arr) AS e, CAST(unnest(range(len(arr))) AS INTEGER) AS entry_index FROM arrays), records AS (SELECT poll_id, entry_index, e.id AS line_id, e.name AS line_name, e.lineStatuses[1].statusSeverityDescription AS status, e.lineStatuses[1].reason AS reason, requested_at AS "timestamp" FROM entries), runs AS (SELECT *, lag(status) OVER w AS prev_status, lead("timestamp") OVER w AS next_time FROM records WHERE line_id IS NOT NULL AND status IS NOT NULL WINDOW w AS (PARTITION BY line_id ORDER BY "timestamp", poll_id, entry_index)), marked AS (SELECT *, sum(CASE WHEN status <> 'Good Service' AND (prev_status IS NULL OR prev_status <> status) THEN 1 ELSE 0 END) OVER (PARTITION BY line_id ORDER BY "timestamp", poll_id, entry_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM runs), intervals AS (SELECT line_id, first(status) AS status, min("timestamp") AS start_time, arg_max(next_time, ("timestamp", poll_id, entry_index)) AS end_time, count(*) AS poll_count FROM marked WHERE status <> 'Good Service' GROUP BY line_id, run)
SELECT line_id, status, start_time, end_time, poll_count FROM intervals
