-- Cronbach's alpha over the students with a mark on every item.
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
complete AS (
    SELECT * FROM cohort_marks
    QUALIFY count(*) OVER (PARTITION BY code_module, code_presentation, id_student)
        = count(DISTINCT id_assessment) OVER (PARTITION BY code_module, code_presentation)
),
items AS (
    SELECT code_module, code_presentation, count(*) AS num_items, sum(variance) AS item_variances
    FROM (
        SELECT code_module, code_presentation, id_assessment, var_samp(mark) AS variance
        FROM complete GROUP BY ALL
    )
    GROUP BY ALL
),
totals AS (
    SELECT code_module, code_presentation, count(*) AS students,
           CASE WHEN min(total) < max(total) THEN var_samp(total) END AS total_variance
    FROM (
        SELECT code_module, code_presentation, id_student, sum(mark) AS total
        FROM complete GROUP BY ALL
    )
    GROUP BY code_module, code_presentation
)
SELECT code_module, code_presentation, num_items, students,
       num_items / (num_items - 1) * (1 - item_variances / total_variance) AS alpha
FROM items JOIN totals USING (code_module, code_presentation)
WHERE num_items >= 2 AND students >= 10
