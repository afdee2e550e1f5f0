-- Pass rate, mean of means and assessments by level, per cohort.
WITH passers AS (
    SELECT DISTINCT id_student, true AS passed FROM submissions WHERE (score >= 40 OR isnan(score))
),
enrolled AS (
    SELECT id_student, code_module, code_presentation
    FROM enrolments
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
    GROUP BY id_student, code_module, code_presentation
),
statistics AS (
    SELECT id_assessment, avg(score) AS mean, stddev_samp(score) AS deviation, count(*) AS n
    FROM submissions
    WHERE score BETWEEN 0 AND 100
    GROUP BY ALL
    HAVING n >= 10
),
means AS (
    SELECT id_student, avg(score) AS mean
    FROM submissions
    WHERE score > 0 OR isnan(score)
    GROUP BY ALL
),
people AS (
    SELECT code_module, code_presentation, count(*) AS total_students,
           100 * count(passed) / count(*) AS pass_rate,
           avg(mean) FILTER (isfinite(mean)) AS mean_of_means
    FROM enrolled LEFT JOIN passers USING (id_student) LEFT JOIN means USING (id_student)
    GROUP BY ALL
    HAVING total_students >= 6
)
SELECT people.*,
       count(*) FILTER (mean < 50) AS hard,
       count(*) FILTER (mean >= 50 AND mean < 70) AS medium,
       count(*) FILTER (mean >= 70) AS easy
FROM people
LEFT JOIN assessment_catalog USING (code_module, code_presentation)
LEFT JOIN statistics USING (id_assessment)
GROUP BY ALL
