-- Every known cohort with its first problem.
WITH offered AS (
    SELECT DISTINCT code_module, code_presentation, true AS listed FROM course_runs
),
work AS (
    SELECT code_module, code_presentation, count(*) AS n,
           sum(weight) FILTER (weight BETWEEN 0 AND 100) AS weights
    FROM assessment_catalog
    GROUP BY ALL
),
people AS (
    SELECT code_module, code_presentation, count(DISTINCT id_student) AS heads
    FROM enrolments
    GROUP BY ALL
)
SELECT code_module, code_presentation,
       listed IS NOT NULL AS on_offer,
       coalesce(n, 0) AS assessments,
       coalesce(weights, 0) AS total_weight,
       coalesce(heads, 0) AS students,
       CASE
           WHEN NOT on_offer THEN 'not_on_offer'
           WHEN assessments = 0 THEN 'no_assessments'
           WHEN students = 0 THEN 'no_students'
           WHEN total_weight <> 0 AND total_weight NOT BETWEEN 99 AND 101 THEN 'bad_weights'
           ELSE 'ok'
       END AS problem
FROM offered
FULL JOIN work USING (code_module, code_presentation)
FULL JOIN people USING (code_module, code_presentation)
WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL
