-- Students and successes per step from one module to the next.
WITH enrolled AS (
    SELECT id_student, code_module, code_presentation,
           coalesce(bool_or(final_result IN ('Pass', 'Distinction')), false) AS succeeded
    FROM enrolments
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
    GROUP BY id_student, code_module, code_presentation
),
taken AS (
    SELECT enrolled.*, starts_on
    FROM enrolled JOIN course_runs USING (code_module, code_presentation)
),
steps AS (
    SELECT a.id_student, a.code_module AS from_module, b.code_module AS to_module,
           b.succeeded AS went_well
    FROM taken a JOIN taken b ON b.id_student = a.id_student AND b.starts_on >= a.starts_on + 90
    QUALIFY b.starts_on = min(b.starts_on) OVER (PARTITION BY a.id_student, a.starts_on)
)
SELECT from_module, to_module, count(DISTINCT id_student) AS students,
       count(DISTINCT id_student) FILTER (went_well) AS succeeded,
       100 * succeeded / students AS success_rate
FROM steps
GROUP BY from_module, to_module
HAVING students >= 6
