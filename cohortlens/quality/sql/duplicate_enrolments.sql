-- Repeated enrolments and the submissions they count once more each.
WITH repeated AS (
    SELECT id_student, code_module, code_presentation, count(*) AS copies,
           count(DISTINCT e) AS versions, count(DISTINCT final_result) AS results
    FROM enrolments e
    WHERE id_student IS NOT NULL
    GROUP BY ALL
    HAVING copies > 1
)
SELECT *,
       (copies - 1) * (
           SELECT count(id_assessment) FROM submissions s
           WHERE s.id_student = repeated.id_student AND (score > 0 OR isnan(score))
       ) AS inflated_count
FROM repeated
