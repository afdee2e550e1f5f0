-- Assessments with enough valid scores to be rated.
SELECT id_assessment, count(*) AS num_submissions
FROM submissions
WHERE score BETWEEN 0 AND 100
GROUP BY ALL
HAVING num_submissions >= 10
