-- Mean on the cohort's own work and over all modules, per enrolment.
WITH enrolled AS (
    SELECT id_student, code_module, code_presentation
    FROM enrolments
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
    GROUP BY id_student, code_module, code_presentation
),
pairs AS (
    SELECT e.*, score,
           c.code_module = e.code_module AND c.code_presentation = e.code_presentation AS is_own
    FROM enrolled e
    JOIN submissions USING (id_student)
    LEFT JOIN assessment_catalog c USING (id_assessment)
    WHERE score > 0 AND score <= 100
)
SELECT id_student, code_module, code_presentation,
       avg(score) FILTER (is_own) AS own_mean, count(*) FILTER (is_own) AS own_count,
       avg(score) AS overall_mean, count(*) AS overall_count
FROM pairs
GROUP BY ALL
