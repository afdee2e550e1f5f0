-- Running and recent mean after each attempt.
WITH attempts AS (
    SELECT DISTINCT id_assessment, id_student, submitted_at, score
    FROM submissions
    WHERE score BETWEEN 0 AND 100
      AND id_assessment IS NOT NULL AND id_student IS NOT NULL AND submitted_at IS NOT NULL
)
SELECT id_student, row_number() OVER student AS seq, id_assessment, submitted_at, score,
       avg(score) OVER (student ROWS UNBOUNDED PRECEDING) AS running_mean,
       avg(score) OVER (student ROWS 2 PRECEDING) AS recent_mean
FROM attempts
WINDOW student AS (PARTITION BY id_student ORDER BY submitted_at, id_assessment, score)
