-- Students who passed anywhere, on the cohort's own work, and by recorded result.
WITH passing AS (
    SELECT DISTINCT id_student, code_module AS module, code_presentation AS presentation,
           true AS passed
    FROM submissions LEFT JOIN assessment_catalog USING (id_assessment)
    WHERE score >= 40 OR isnan(score)
)
SELECT code_module, code_presentation,
       count(DISTINCT id_student) AS total_students,
       count(DISTINCT id_student) FILTER (passed) AS passed_anywhere,
       count(DISTINCT id_student) FILTER (module = code_module AND presentation = code_presentation)
           AS passed_here,
       count(DISTINCT id_student) FILTER (final_result IN ('Pass', 'Distinction'))
           AS passed_recorded,
       100 * passed_here / total_students AS own_pass_rate
FROM enrolments LEFT JOIN passing USING (id_student)
WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL
GROUP BY code_module, code_presentation
HAVING total_students >= 6
