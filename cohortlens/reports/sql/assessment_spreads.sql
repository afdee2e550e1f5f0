-- Sample standard deviation per assessment.
WITH statistics AS (
    SELECT id_assessment, avg(score) AS mean, stddev_samp(score) AS deviation, count(*) AS n
    FROM submissions
    WHERE score BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT id_assessment, deviation, n AS num_submissions FROM statistics
