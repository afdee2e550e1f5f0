-- Best positive score of every enrolled student, null without one.
SELECT e.id_student, code_module, code_presentation, max(score) AS best_score
FROM enrolments e
LEFT JOIN (FROM submissions WHERE score > 0 OR isnan(score)) USING (id_student)
WHERE e.id_student IS NOT NULL
GROUP BY ALL
