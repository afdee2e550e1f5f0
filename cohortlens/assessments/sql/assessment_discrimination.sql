-- Correlation of each mark with the mean of the student's other marks in the cohort.
WITH marks AS (
    SELECT id_assessment, id_student, max(score) AS mark
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL AND id_student IS NOT NULL
    GROUP BY ALL
),
cohort_marks AS (
    SELECT marks.*, code_module, code_presentation
    FROM marks JOIN assessment_catalog USING (id_assessment)
    WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL
),
rests AS (
    SELECT a.id_assessment, id_student, a.mark, avg(b.mark) AS rest_mean
    FROM cohort_marks a JOIN cohort_marks b USING (id_student, code_module, code_presentation)
    WHERE a.id_assessment <> b.id_assessment
    GROUP BY ALL
)
SELECT id_assessment, count(*) AS students,
       CASE WHEN min(mark) < max(mark) AND min(rest_mean) < max(rest_mean)
           THEN corr(mark, rest_mean) END AS discrimination,
       discrimination < 0.2 AS weak
FROM rests
GROUP BY id_assessment
HAVING students >= 10
