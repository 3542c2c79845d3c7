-- Every stored journey row.
SELECT * FROM journeys
