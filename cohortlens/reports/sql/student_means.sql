-- Mean positive score per student.
SELECT id_student, avg(score) AS mean_score
FROM submissions
WHERE (score > 0 OR isnan(score)) AND id_student IS NOT NULL
GROUP BY ALL
