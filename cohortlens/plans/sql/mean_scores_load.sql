-- The loaded mean scores: null codes are blank, and one overlong code refuses them all.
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
       mean_score, num_assessments::INT AS num_assessments
FROM means
WHERE NOT EXISTS (FROM means WHERE length(code_module) > 10 OR length(code_presentation) > 10)
