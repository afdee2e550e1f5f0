-- Submissions with the first reason for which they match no enrolment.
SELECT s.id_assessment, s.id_student, s.submitted_at,
       CASE
           WHEN s.id_student IS NULL THEN 'no_student'
           WHEN s.id_assessment IS NULL THEN 'no_assessment'
           WHEN NOT EXISTS (FROM enrolments e WHERE e.id_student = s.id_student)
               THEN 'unknown_student'
           WHEN c.id_assessment IS NULL THEN 'unknown_assessment'
           ELSE 'not_enrolled'
       END AS reason
FROM submissions s LEFT JOIN assessment_catalog c ON c.id_assessment = s.id_assessment
WHERE NOT EXISTS (
    FROM enrolments e
    WHERE e.id_student = s.id_student
      AND e.code_module = c.code_module AND e.code_presentation = c.code_presentation
)
