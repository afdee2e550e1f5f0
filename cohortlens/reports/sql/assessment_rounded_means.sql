-- Mean per assessment, also rounded as a decimal number.
WITH statistics AS (
    SELECT id_assessment, avg(score) AS mean, stddev_samp(score) AS deviation, count(*) AS n
    FROM submissions
    WHERE score BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT id_assessment, mean, round(mean::DECIMAL(18, 11), 2)::DOUBLE AS avg_score FROM statistics
