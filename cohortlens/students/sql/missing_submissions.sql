-- Owed assessments with no submission row.
WITH enrolled AS (
    SELECT id_student, code_module, code_presentation,
           min(date_unregistration) AS leaving_day
    FROM enrolments
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
    GROUP BY id_student, code_module, code_presentation
)
SELECT id_student, code_module, code_presentation, id_assessment, due_day
FROM enrolled
JOIN assessment_catalog USING (code_module, code_presentation)
ANTI JOIN submissions USING (id_student, id_assessment)
WHERE due_day IS NOT NULL AND (leaving_day IS NULL OR leaving_day > due_day)
