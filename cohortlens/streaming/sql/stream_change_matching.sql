-- Each change with the attempts at that mark in the 30 days before it.
WITH attempts AS (
    SELECT DISTINCT id_assessment, id_student, submitted_at, score
    FROM submissions
    WHERE score BETWEEN 0 AND 100
      AND id_assessment IS NOT NULL AND id_student IS NOT NULL AND submitted_at IS NOT NULL
)
SELECT DISTINCT change_id, id_assessment, id_student, submitted_at, score AS old_score, new_score
FROM score_changes JOIN attempts USING (id_assessment, id_student)
WHERE changed_at BETWEEN submitted_at AND submitted_at + INTERVAL 720 HOUR
