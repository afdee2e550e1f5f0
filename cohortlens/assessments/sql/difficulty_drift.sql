-- Each rated assessment beside its counterpart in an earlier presentation.
WITH statistics AS (
    SELECT id_assessment, avg(score) AS mean, stddev_samp(score) AS deviation, count(*) AS n
    FROM submissions
    WHERE score BETWEEN 0 AND 100
    GROUP BY ALL
    HAVING n >= 10
),
slots AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY code_module, code_presentation, assessment_type
               ORDER BY due_day NULLS LAST, id_assessment
           )::INT AS slot
    FROM assessment_catalog
    WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND assessment_type IS NOT NULL
),
rated AS (
    SELECT *,
           CASE WHEN mean >= 70 THEN 'Easy' WHEN mean >= 50 THEN 'Medium' ELSE 'Hard' END AS level
    FROM slots JOIN statistics USING (id_assessment)
)
SELECT a.id_assessment, slot, a.mean AS mean_score, b.id_assessment AS previous_assessment,
       b.mean AS previous_mean, a.level <> b.level AS level_changed
FROM rated a JOIN rated b USING (code_module, assessment_type, slot)
WHERE b.code_presentation < a.code_presentation
QUALIFY row_number() OVER (PARTITION BY a.id_assessment ORDER BY b.code_presentation DESC) = 1
