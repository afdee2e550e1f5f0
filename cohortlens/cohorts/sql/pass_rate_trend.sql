-- Each run's pass rate beside the one before and the last three pooled.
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
SELECT code_module, code_presentation, starts_on,
       100 * passed_students / total_students AS pass_rate,
       lag(code_presentation) OVER runs AS previous_presentation,
       lag(100 * passed_students / total_students) OVER runs AS previous_rate,
       100 * sum(passed_students) OVER (runs ROWS 2 PRECEDING)
           / sum(total_students) OVER (runs ROWS 2 PRECEDING) AS pooled_rate
FROM cohorts JOIN course_runs USING (code_module, code_presentation)
WHERE starts_on IS NOT NULL
WINDOW runs AS (PARTITION BY code_module ORDER BY starts_on, code_presentation)
