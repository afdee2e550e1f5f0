-- Weighted grade per enrolment over every graded assessment of its cohort.
WITH marks AS (
    SELECT id_assessment, id_student, max(score) AS mark
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL AND id_student IS NOT NULL
    GROUP BY ALL
),
enrolled AS (
    SELECT id_student, code_module, code_presentation
    FROM enrolments
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
    GROUP BY id_student, code_module, code_presentation
)
SELECT id_student, code_module, code_presentation,
       count(*) AS graded, count(mark) AS marked,
       round(sum(weight * coalesce(mark, 0)) / sum(weight), 10) AS grade, grade >= 40 AS passed
FROM enrolled
JOIN assessment_catalog USING (code_module, code_presentation)
LEFT JOIN marks USING (id_assessment, id_student)
WHERE weight > 0 AND weight <= 100
GROUP BY id_student, code_module, code_presentation
