-- Pass rate per cohort at each of six pass marks.
WITH pairs AS (
    SELECT DISTINCT id_student, code_module, code_presentation, score,
           unnest([30, 40, 50, 60, 70, 80]) AS pass_mark
    FROM enrolments LEFT JOIN submissions USING (id_student)
)
SELECT code_module, code_presentation, pass_mark,
       count(DISTINCT id_student) AS total_students,
       count(DISTINCT id_student) FILTER (score >= pass_mark OR isnan(score)) AS passed_students,
       100 * passed_students / total_students AS pass_rate
FROM pairs
GROUP BY code_module, code_presentation, pass_mark
HAVING total_students >= 6
