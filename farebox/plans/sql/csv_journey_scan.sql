-- Landed CSV data lines bound to journey fields by header name.
WITH clean AS (
    SELECT file_name, landed_at, line_number, regexp_replace(line, '\r$', '') AS line
    FROM journey_csv_lines
), headers AS (
    SELECT file_name, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS header
    FROM clean WHERE line_number = 1
), split AS (
    SELECT c.file_name, c.landed_at, c.line_number, c.line, h.header,
           list_transform(regexp_extract_all(',' || c.line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
    FROM clean c JOIN headers h ON c.file_name = h.file_name
    WHERE c.line_number > 1 AND c.line <> ''
), scanned AS (
    SELECT file_name, landed_at, line_number, line,
           nullif(CASE WHEN coalesce(list_position(header, 'journey_id'), 0) > 0 THEN fields[list_position(header, 'journey_id')] END, '') AS "journey_id",
           nullif(CASE WHEN coalesce(list_position(header, 'timestamp'), 0) > 0 THEN fields[list_position(header, 'timestamp')] END, '') AS "timestamp",
           nullif(CASE WHEN coalesce(list_position(header, 'transport_mode'), 0) > 0 THEN fields[list_position(header, 'transport_mode')] END, '') AS "transport_mode",
           nullif(CASE WHEN coalesce(list_position(header, 'station_start'), 0) > 0 THEN fields[list_position(header, 'station_start')] END, '') AS "station_start",
           nullif(CASE WHEN coalesce(list_position(header, 'station_end'), 0) > 0 THEN fields[list_position(header, 'station_end')] END, '') AS "station_end",
           nullif(CASE WHEN coalesce(list_position(header, 'passenger_count'), 0) > 0 THEN fields[list_position(header, 'passenger_count')] END, '') AS "passenger_count",
           nullif(CASE WHEN coalesce(list_position(header, 'journey_duration'), 0) > 0 THEN fields[list_position(header, 'journey_duration')] END, '') AS "journey_duration",
           nullif(CASE WHEN coalesce(list_position(header, 'fare_amount'), 0) > 0 THEN fields[list_position(header, 'fare_amount')] END, '') AS "fare_amount",
           nullif(CASE WHEN coalesce(list_position(header, 'is_peak'), 0) > 0 THEN fields[list_position(header, 'is_peak')] END, '') AS "is_peak",
           nullif(CASE WHEN coalesce(list_position(header, 'day_of_week'), 0) > 0 THEN fields[list_position(header, 'day_of_week')] END, '') AS "day_of_week",
           CAST(len(fields) AS INTEGER) AS field_count, CAST(len(header) AS INTEGER) AS header_count
    FROM split
)
SELECT file_name, line_number, "journey_id", "timestamp", "transport_mode", "station_start", "station_end", "passenger_count", "journey_duration", "fare_amount", "is_peak", "day_of_week", field_count, header_count FROM scanned
