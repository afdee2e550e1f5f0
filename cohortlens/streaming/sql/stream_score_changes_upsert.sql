-- The latest usable change to each mark, where it sets a score.
WITH usable AS (
    SELECT DISTINCT change_id, id_assessment, id_student, change_type, new_score, changed_at
    FROM score_changes
    WHERE id_assessment IS NOT NULL AND id_student IS NOT NULL
      AND (change_type = 'void' OR change_type = 'set' AND new_score BETWEEN 0 AND 100)
),
latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY id_assessment, id_student ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT id_assessment, id_student, new_score AS score, change_id, changed_at
FROM latest
WHERE change_type = 'set'
