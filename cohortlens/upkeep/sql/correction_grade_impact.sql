-- Every course grade before and after the corrections, where the two differ.
WITH marks AS (
    SELECT id_assessment, id_student, max(score) AS mark
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL AND id_student IS NOT NULL
    GROUP BY ALL
),
usable AS (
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
),
grades AS (
    SELECT id_student, code_module, code_presentation,
           sum(weight * coalesce(mark, 0)) / sum(weight) AS old_grade,
           sum(weight * CASE WHEN change_type = 'void' THEN 0 ELSE coalesce(new_score, mark, 0) END)
               / sum(weight) AS new_grade
    FROM (SELECT DISTINCT id_student, code_module, code_presentation FROM enrolments)
    JOIN assessment_catalog USING (code_module, code_presentation)
    LEFT JOIN marks USING (id_assessment, id_student)
    LEFT JOIN latest USING (id_assessment, id_student)
    WHERE weight > 0 AND weight <= 100
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN round(old_grade, 10) < 40 AND round(new_grade, 10) >= 40 THEN 'now_passes'
           WHEN round(old_grade, 10) >= 40 AND round(new_grade, 10) < 40 THEN 'now_fails'
           ELSE 'same'
       END AS outcome
FROM grades
WHERE abs(old_grade - new_grade) > 1e-10
