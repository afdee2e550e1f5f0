-- The marks at the start of 2024, as corrected by then.
WITH marks AS (
    SELECT id_assessment, id_student, max(score) AS mark
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL AND id_student IS NOT NULL
      AND submitted_at <= TIMESTAMP '2024-01-01'
    GROUP BY ALL
),
usable AS (
    SELECT DISTINCT change_id, id_assessment, id_student, change_type, new_score, changed_at
    FROM score_changes
    WHERE id_assessment IS NOT NULL AND id_student IS NOT NULL
      AND (change_type = 'void' OR change_type = 'set' AND new_score BETWEEN 0 AND 100)
),
latest AS (
    SELECT * FROM usable WHERE changed_at <= TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY id_assessment, id_student ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT id_assessment, id_student, coalesce(new_score, mark) AS mark, change_id
FROM marks FULL JOIN latest USING (id_assessment, id_student)
WHERE change_type IS DISTINCT FROM 'void'
