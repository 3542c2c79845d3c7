-- Underground journeys (exact spelling) whose stored year is 2024.
SELECT * FROM journeys WHERE transport_mode = 'Underground' AND year = 2024
