-- Pass rates at four levels, each student once per row.
WITH passers AS (
    SELECT DISTINCT id_student, true AS passed FROM submissions WHERE (score >= 40 OR isnan(score))
)
SELECT ['cohort', 'module', 'presentation', 'all'][grouping(code_module, code_presentation) + 1]
           AS level,
       code_module, code_presentation,
       count(DISTINCT id_student) AS total_students,
       count(DISTINCT id_student) FILTER (passed) AS passed_students,
       100 * passed_students / total_students AS pass_rate
FROM enrolments LEFT JOIN passers USING (id_student)
GROUP BY CUBE (code_module, code_presentation)
HAVING total_students >= 6
