-- Pass rates from all submissions for 2023J and from those before 2024 for the rest.
WITH passers AS (
    SELECT DISTINCT id_student, true AS passed FROM submissions WHERE (score >= 40 OR isnan(score))
),
early_passers AS (
    SELECT DISTINCT id_student, true AS passed FROM submissions WHERE (score >= 40 OR isnan(score))
      AND submitted_at < TIMESTAMP '2024-01-01'
),
cohorts AS (
    SELECT code_module, code_presentation,
           count(DISTINCT id_student) AS total_students,
           count(DISTINCT id_student) FILTER (passed) AS passed_students
    FROM enrolments LEFT JOIN passers USING (id_student)
    GROUP BY ALL
    HAVING total_students >= 6
),
early_cohorts AS (
    SELECT code_module, code_presentation,
           count(DISTINCT id_student) AS total_students,
           count(DISTINCT id_student) FILTER (passed) AS passed_students
    FROM enrolments LEFT JOIN early_passers USING (id_student)
    GROUP BY ALL
    HAVING total_students >= 6
),
stored AS (
    SELECT *, true AS refreshed FROM cohorts WHERE code_presentation = '2023J'
    UNION ALL
    SELECT *, false FROM early_cohorts WHERE code_presentation <> '2023J'
)
SELECT code_module, code_presentation, total_students, passed_students,
       100 * passed_students / total_students AS pass_rate, refreshed
FROM stored
WHERE code_module IS NOT NULL
