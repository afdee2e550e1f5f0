-- The rounded spread of every known assessment; null for a single score.
WITH statistics AS (
    SELECT id_assessment, avg(score) AS mean, stddev_samp(score) AS deviation, count(*) AS n
    FROM submissions
    WHERE score BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT id_assessment, round(deviation::DECIMAL(18, 11), 2)::DOUBLE AS score_stddev,
       n::INT AS num_submissions
FROM statistics
WHERE id_assessment IS NOT NULL
