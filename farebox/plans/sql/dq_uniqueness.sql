-- Distinct journey ids (NULL counted as one value) as a percentage of rows.
SELECT 'uniqueness_score' AS metric,
       100.0::DOUBLE * (count(DISTINCT journey_id) + max(CASE WHEN journey_id IS NULL THEN 1 ELSE 0 END))
           / nullif(count(*), 0) AS value
FROM journeys
