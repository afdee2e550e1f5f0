-- Pass rates of background groups and their ratio to the best group.
WITH passers AS (
    SELECT DISTINCT id_student, true AS passed FROM submissions WHERE (score >= 40 OR isnan(score))
),
backgrounds AS (
    UNPIVOT enrolments
    ON gender, home_region, highest_education, age_band, disability
    INTO NAME attribute VALUE value
),
rates AS (
    SELECT code_module, attribute, value, count(DISTINCT id_student) AS total_students,
           100 * count(DISTINCT id_student) FILTER (passed) / total_students AS pass_rate
    FROM backgrounds LEFT JOIN passers USING (id_student)
    WHERE code_module IS NOT NULL
    GROUP BY code_module, attribute, value
    HAVING total_students >= 6
)
SELECT *,
       pass_rate / nullif(max(pass_rate) OVER (PARTITION BY code_module, attribute), 0)
           AS ratio_to_best
FROM rates
