-- Positive scores per student, and those that name an assessment.
SELECT id_student, count(*) AS scored, count(id_assessment) AS assessed
FROM submissions
WHERE (score > 0 OR isnan(score)) AND id_student IS NOT NULL
GROUP BY ALL
