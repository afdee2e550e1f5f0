-- The period in which each corrected score held.
WITH usable AS (
    SELECT DISTINCT change_id, id_assessment, id_student, change_type, new_score, changed_at
    FROM score_changes
    WHERE id_assessment IS NOT NULL AND id_student IS NOT NULL
      AND (change_type = 'void' OR change_type = 'set' AND new_score BETWEEN 0 AND 100)
)
SELECT change_id, id_assessment, id_student, new_score AS score,
       (count(*) FILTER (change_type = 'set') OVER mark)::INT AS version,
       changed_at AS valid_from,
       lead(changed_at) OVER mark AS valid_to
FROM usable
WINDOW mark AS (PARTITION BY id_assessment, id_student ORDER BY changed_at, change_id)
QUALIFY change_type = 'set'
