-- Rows, invalid scores and mean score per day and assessment type.
SELECT submitted_at::DATE AS submitted_on, assessment_type, count(*) AS total_rows,
       count(*) - count(*) FILTER (score BETWEEN 0 AND 100) AS invalid_rows,
       avg(score) FILTER (score BETWEEN 0 AND 100) AS mean_score
FROM submissions LEFT JOIN assessment_catalog USING (id_assessment)
WHERE submitted_at IS NOT NULL
GROUP BY ALL
