-- Rows that each load would stage, drop, blank and find too long.
WITH means AS (
    SELECT id_student, code_module, code_presentation,
           avg(score) AS mean_score, count(id_assessment) AS num_assessments
    FROM submissions JOIN enrolments USING (id_student)
    WHERE (score > 0 OR isnan(score))
    GROUP BY ALL
),
passers AS (
    SELECT DISTINCT id_student, true AS passed FROM submissions WHERE (score >= 40 OR isnan(score))
),
cohorts AS (
    SELECT code_module, code_presentation,
           count(DISTINCT id_student) AS total_students,
           count(DISTINCT id_student) FILTER (passed) AS passed_students
    FROM enrolments LEFT JOIN passers USING (id_student)
    GROUP BY ALL
    HAVING total_students >= 6
),
statistics AS (
    SELECT id_assessment, avg(score) AS mean, stddev_samp(score) AS deviation, count(*) AS n
    FROM submissions
    WHERE score BETWEEN 0 AND 100
    GROUP BY ALL
    HAVING n >= 10
)
SELECT 'student_mean_scores' AS table_name, count(*) AS staged_rows, 0::BIGINT AS dropped_rows,
       count(*) FILTER (code_module IS NULL OR code_presentation IS NULL) AS blanked_rows,
       count(*) FILTER (length(code_module) > 10 OR length(code_presentation) > 10) AS overlong_rows
FROM means
UNION ALL
SELECT 'module_pass_rates', count(*), count(*) FILTER (coalesce(code_module, '') = ''),
       count(*) FILTER (code_module <> '' AND code_presentation IS NULL),
       count(*) FILTER (
           code_module <> '' AND (length(code_module) > 10 OR length(code_presentation) > 10)
       )
FROM cohorts
UNION ALL
SELECT 'assessment_difficulty', count(*), count(*) - count(id_assessment), 0, 0 FROM statistics
