-- Journeys whose stored year is 2024.
SELECT * FROM journeys WHERE year = 2024
