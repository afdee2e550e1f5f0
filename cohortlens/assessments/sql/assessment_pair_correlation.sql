-- Correlation of every two assessments of a cohort.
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
)
SELECT a.id_assessment AS first_assessment, b.id_assessment AS second_assessment,
       count(*) AS students, avg(a.mark) AS first_mean, avg(b.mark) AS second_mean,
       CASE WHEN min(a.mark) < max(a.mark) AND min(b.mark) < max(b.mark)
           THEN corr(a.mark, b.mark) END AS correlation
FROM cohort_marks a JOIN cohort_marks b USING (id_student, code_module, code_presentation)
WHERE a.id_assessment < b.id_assessment
GROUP BY a.id_assessment, b.id_assessment
HAVING students >= 10
