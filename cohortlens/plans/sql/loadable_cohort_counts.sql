-- Codes and counts, as text, of the pass rates that name a module.
WITH passers AS (
    SELECT DISTINCT id_student, true AS passed FROM submissions WHERE (score >= 40 OR isnan(score))
),
cohorts AS (
    SELECT code_module, code_presentation,
           count(DISTINCT id_student) AS total_students,
           count(DISTINCT id_student) FILTER (passed) AS passed_students
    FROM enrolments LEFT JOIN passers USING (id_student)
    GROUP BY ALL
    HAVING total_students >= 6
)
SELECT coalesce(code_module, '') AS code_module,
       coalesce(code_presentation, '') AS code_presentation,
       total_students::VARCHAR AS total_students, passed_students::VARCHAR AS passed_students
FROM cohorts
WHERE cohorts.code_module <> ''
