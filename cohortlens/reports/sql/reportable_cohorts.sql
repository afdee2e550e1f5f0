-- Cohorts with enough distinct students to be published.
SELECT code_module, code_presentation, count(DISTINCT id_student) AS total_students
FROM enrolments
GROUP BY ALL
HAVING total_students >= 6
