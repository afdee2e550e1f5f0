-- Runs of three or more failing attempts, found as islands of consecutive positions.
WITH attempts AS (
    SELECT DISTINCT id_assessment, id_student, submitted_at, score
    FROM submissions
    WHERE score BETWEEN 0 AND 100
      AND id_assessment IS NOT NULL AND id_student IS NOT NULL AND submitted_at IS NOT NULL
),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY id_student ORDER BY submitted_at, id_assessment, score)
               AS position
    FROM attempts
),
failing AS (
    SELECT *, position - row_number() OVER (PARTITION BY id_student ORDER BY position) AS island
    FROM numbered
    WHERE score < 40
)
SELECT id_student, row_number() OVER (PARTITION BY id_student ORDER BY island)::INT AS streak_no,
       min(submitted_at) AS started_at, max(submitted_at) AS ended_at, count(*) AS attempts
FROM failing
GROUP BY id_student, island
HAVING count(*) >= 3
