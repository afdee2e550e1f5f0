-- Enrolment rows at three levels of detail.
SELECT id_student, code_module, code_presentation, 'enrolment' AS level, count(*) AS total_rows
FROM enrolments GROUP BY id_student, code_module, code_presentation
UNION ALL
SELECT NULL, code_module, code_presentation, 'cohort', count(*)
FROM enrolments GROUP BY code_module, code_presentation
UNION ALL
SELECT NULL, code_module, NULL, 'module', count(*)
FROM enrolments GROUP BY code_module
