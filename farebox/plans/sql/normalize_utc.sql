-- Journey times read as Europe/Lisbon wall-clock time, as UTC instants.
SELECT journey_id, "timestamp",
       timezone('Europe/Lisbon', "timestamp" AT TIME ZONE 'UTC') AS timestamp_utc
FROM journeys
