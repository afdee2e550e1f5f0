-- The records in each report's file, and the sum of the counts that they rest on.
WITH means AS (
    SELECT count(id_assessment) AS n
    FROM submissions JOIN enrolments USING (id_student)
    WHERE score > 0 OR isnan(score)
    GROUP BY id_student, code_module, code_presentation
),
cohorts AS (
    SELECT count(DISTINCT id_student) AS n
    FROM enrolments
    GROUP BY code_module, code_presentation
    HAVING n > 5
),
rated AS (
    SELECT count(*) AS n
    FROM submissions
    WHERE score BETWEEN 0 AND 100
    GROUP BY id_assessment
    HAVING n >= 10
)
SELECT 'mean_scores/mean_scores_data.csv' AS path,
       count(*) AS records, coalesce(sum(n), 0)::BIGINT AS count_sum
FROM means
UNION ALL
SELECT 'pass_rates/pass_rates_data.csv', count(*), coalesce(sum(n), 0)::BIGINT FROM cohorts
UNION ALL
SELECT 'assessment_difficulty/assessment_difficulty_data.csv', count(*), coalesce(sum(n), 0)::BIGINT
FROM rated
