-- The mean scores with null codes blank.
WITH means AS (
    SELECT id_student, code_module, code_presentation,
           avg(score) AS mean_score, count(id_assessment) AS num_assessments
    FROM submissions JOIN enrolments USING (id_student)
    WHERE (score > 0 OR isnan(score))
    GROUP BY ALL
)
SELECT id_student,
       coalesce(code_module, '') AS code_module,
       coalesce(code_presentation, '') AS code_presentation,
       mean_score, num_assessments
FROM means
