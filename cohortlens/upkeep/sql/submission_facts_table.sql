-- Every submission with its cohort, lateness and validity.
SELECT id_assessment, id_student, score, submitted_at,
       code_module, code_presentation, assessment_type,
       CASE
           WHEN date_submitted > due_day THEN date_submitted::BIGINT - due_day
           WHEN date_submitted <= due_day THEN 0
       END AS days_late,
       coalesce(score BETWEEN 0 AND 100, false) AS is_valid,
       EXISTS (
           FROM enrolments e
           WHERE e.id_student = s.id_student
             AND e.code_module = c.code_module AND e.code_presentation = c.code_presentation
       ) AS is_enrolled
FROM submissions s LEFT JOIN assessment_catalog c USING (id_assessment)
