-- Rows in the three tables of the database; a refused table stays empty.
WITH means AS (
    SELECT DISTINCT id_student, code_module, code_presentation
    FROM enrolments
    WHERE id_student IN (SELECT id_student FROM submissions WHERE score > 0 OR isnan(score))
),
cohorts AS (
    SELECT code_module, code_presentation
    FROM enrolments
    WHERE code_module <> ''
    GROUP BY ALL
    HAVING count(DISTINCT id_student) > 5
),
rated AS (
    SELECT id_assessment
    FROM submissions
    WHERE score BETWEEN 0 AND 100
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT 'student_mean_scores' AS table_name, count(*) AS row_count
FROM means
WHERE NOT EXISTS (FROM means WHERE length(code_module) > 10 OR length(code_presentation) > 10)
UNION ALL
SELECT 'module_pass_rates', count(*)
FROM cohorts
WHERE NOT EXISTS (FROM cohorts WHERE length(code_module) > 10 OR length(code_presentation) > 10)
UNION ALL
SELECT 'assessment_difficulty', count(id_assessment) FROM rated
