-- Every distinct valid attempt.
WITH attempts AS (
    SELECT DISTINCT id_assessment, id_student, submitted_at, score
    FROM submissions
    WHERE score BETWEEN 0 AND 100
      AND id_assessment IS NOT NULL AND id_student IS NOT NULL AND submitted_at IS NOT NULL
)
SELECT * FROM attempts
