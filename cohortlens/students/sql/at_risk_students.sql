-- Students still enrolled at day 90 with missed work or low marks.
WITH marks AS (
    SELECT id_assessment, id_student, max(score) AS mark
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL AND id_student IS NOT NULL
      AND date_submitted <= 90
    GROUP BY ALL
),
enrolled AS (
    SELECT id_student, code_module, code_presentation,
           min(date_unregistration) AS leaving_day
    FROM enrolments
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
    GROUP BY id_student, code_module, code_presentation
),
progress AS (
    SELECT id_student, code_module, code_presentation,
           count(*) AS due, count(*) - count(mark) AS missed, avg(mark) AS mean_mark
    FROM enrolled
    JOIN assessment_catalog USING (code_module, code_presentation)
    LEFT JOIN marks USING (id_assessment, id_student)
    WHERE due_day <= 90 AND coalesce(leaving_day > 90, true)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN missed < 2 THEN 'low_marks' WHEN mean_mark < 40 THEN 'both' ELSE 'missed_work' END
           AS reason
FROM progress
WHERE missed >= 2 OR mean_mark < 40
