-- Distinct students per cohort.
SELECT code_module, code_presentation, count(DISTINCT id_student) AS total_students
FROM enrolments
GROUP BY ALL
