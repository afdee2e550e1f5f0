-- Mean score over all pairs of a submission and an enrolment row of the same student.
WITH means AS (
    SELECT id_student, code_module, code_presentation,
           avg(score) AS mean_score, count(id_assessment) AS num_assessments
    FROM submissions JOIN enrolments USING (id_student)
    WHERE (score > 0 OR isnan(score))
    GROUP BY ALL
)
SELECT * FROM means
