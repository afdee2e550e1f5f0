-- Distinct students and passers per assessment.
SELECT id_assessment,
       count(DISTINCT id_student) AS total_students,
       count(DISTINCT id_student) FILTER (score >= 40 OR isnan(score)) AS passed_students
FROM submissions
WHERE id_student IS NOT NULL
GROUP BY ALL
