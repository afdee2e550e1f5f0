-- Failing and valid scores of the assessments that have a failing one.
SELECT id_assessment, count(*) FILTER (score < 40) AS failing, count(*) AS valid
FROM submissions
WHERE score BETWEEN 0 AND 100
GROUP BY ALL
HAVING min(score) < 40
