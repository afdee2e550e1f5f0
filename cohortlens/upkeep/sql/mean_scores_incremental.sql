-- The mean scores over both batches, and the last batch that gave each a score.
SELECT id_student, code_module, code_presentation,
       avg(score) AS mean_score, count(id_assessment) AS num_assessments,
       max(CASE WHEN submitted_at < TIMESTAMP '2024-01-01' THEN 1 ELSE 2 END) AS last_batch
FROM submissions JOIN enrolments USING (id_student)
WHERE score > 0 OR isnan(score)
GROUP BY ALL
