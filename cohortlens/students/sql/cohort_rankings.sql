-- Rank by mean mark within each cohort.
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
enrolled AS (
    SELECT id_student, code_module, code_presentation
    FROM enrolments
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
    GROUP BY id_student, code_module, code_presentation
),
means AS (
    SELECT id_student, code_module, code_presentation, avg(mark) AS mean_mark
    FROM cohort_marks JOIN enrolled USING (id_student, code_module, code_presentation)
    GROUP BY ALL
)
SELECT *,
       rank() OVER (cohort ORDER BY mean_mark DESC) AS position,
       count(*) OVER cohort AS ranked_students,
       100 * cume_dist() OVER (cohort ORDER BY mean_mark) AS percentile
FROM means
WINDOW cohort AS (PARTITION BY code_module, code_presentation)
