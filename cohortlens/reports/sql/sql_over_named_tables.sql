-- Scores by presentation and final result, over the actual pairs.
SELECT code_presentation, final_result,
       count(*) AS pairs, count(DISTINCT id_student) AS students, avg(score) AS mean_score
FROM submissions JOIN enrolments USING (id_student)
WHERE score BETWEEN 0 AND 100
GROUP BY ALL
