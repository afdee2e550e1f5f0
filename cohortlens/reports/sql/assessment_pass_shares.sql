-- Percentage of passers per assessment, half up to 14 decimals.
WITH counts AS (
    SELECT id_assessment,
           count(DISTINCT id_student) AS total_students,
           count(DISTINCT id_student) FILTER (score >= 40 OR isnan(score)) AS passed_students
    FROM submissions
    WHERE id_student IS NOT NULL
    GROUP BY ALL
)
SELECT id_assessment,
       ((2 * passed_students::HUGEINT * 10000000000000000 + total_students)
        // (2 * total_students) || 'e-14')::DOUBLE AS pass_rate
FROM counts
