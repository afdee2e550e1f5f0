-- The last attempt per student and assessment.
WITH attempts AS (
    SELECT id_assessment, id_student, submitted_at, score, count(*) AS copies
    FROM submissions
    WHERE id_assessment IS NOT NULL AND id_student IS NOT NULL
    GROUP BY ALL
)
SELECT id_assessment, id_student, submitted_at, score,
       count(*) OVER mark AS attempts, (sum(copies) OVER mark)::BIGINT AS total_rows
FROM attempts
WINDOW mark AS (PARTITION BY id_assessment, id_student)
QUALIFY row_number() OVER (mark ORDER BY submitted_at DESC NULLS LAST, score DESC NULLS LAST) = 1
