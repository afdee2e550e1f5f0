-- Wilson interval of each pass rate against the overall rate.
WITH passers AS (
    SELECT DISTINCT id_student, true AS passed FROM submissions WHERE (score >= 40 OR isnan(score))
),
cohorts AS (
    SELECT code_module, code_presentation,
           count(DISTINCT id_student) AS total_students,
           count(DISTINCT id_student) FILTER (passed) AS passed_students
    FROM enrolments LEFT JOIN passers USING (id_student)
    GROUP BY ALL
    HAVING total_students >= 6
),
intervals AS (
    SELECT *, total_students AS n, passed_students / n AS p, 1.96::DOUBLE AS z,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin,
           100 * sum(passed_students) OVER () / sum(total_students) OVER () AS overall
    FROM cohorts
)
SELECT code_module, code_presentation, total_students, 100 * p AS pass_rate,
       CASE WHEN p = 0 THEN 0 ELSE 100 * (centre - margin) END AS lower_rate,
       CASE WHEN p = 1 THEN 100 ELSE 100 * (centre + margin) END AS upper_rate,
       CASE WHEN upper_rate < overall THEN 'low' WHEN lower_rate > overall THEN 'high'
           ELSE 'typical' END AS verdict
FROM intervals
