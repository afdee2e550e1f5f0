-- Rows per student and table, without the students whose dates all lie before 2023.
WITH named AS (
    SELECT id_student, 'submission' AS kind, submitted_at AS moment FROM submissions
    UNION ALL
    SELECT id_student, 'change', changed_at FROM score_changes
    UNION ALL
    SELECT id_student, 'enrolment', starts_on::TIMESTAMP
    FROM enrolments LEFT JOIN course_runs USING (code_module, code_presentation)
)
SELECT id_student,
       count(*) FILTER (kind = 'submission') AS submission_rows,
       count(*) FILTER (kind = 'enrolment') AS enrolment_rows,
       count(*) FILTER (kind = 'change') AS change_rows
FROM named
GROUP BY id_student
HAVING id_student IS NULL OR max(moment) IS NULL OR max(moment) >= TIMESTAMP '2023-01-01'
