-- Sorted cohorts and marks of each enrolled student.
WITH marks AS (
    SELECT id_assessment, id_student, max(score) AS mark
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL AND id_student IS NOT NULL
    GROUP BY ALL
),
enrolled AS (
    SELECT id_student, code_module, code_presentation
    FROM enrolments
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
    GROUP BY id_student, code_module, code_presentation
),
cohort_lists AS (
    SELECT id_student,
           list(
               struct_pack(code_module, code_presentation) ORDER BY code_presentation, code_module
           ) AS cohort_list
    FROM enrolled
    GROUP BY id_student
),
mark_lists AS (
    SELECT id_student,
           list(struct_pack(id_assessment, code_module, mark) ORDER BY id_assessment) AS mark_list
    FROM marks LEFT JOIN assessment_catalog USING (id_assessment)
    GROUP BY id_student
)
SELECT id_student, coalesce(cohort_list, []) AS cohorts, coalesce(mark_list, []) AS marks
FROM (SELECT DISTINCT id_student FROM enrolments WHERE id_student IS NOT NULL)
LEFT JOIN cohort_lists USING (id_student)
LEFT JOIN mark_lists USING (id_student)
