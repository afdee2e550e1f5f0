-- Difficulty level per assessment, whatever its size.
WITH statistics AS (
    SELECT id_assessment, avg(score) AS mean, stddev_samp(score) AS deviation, count(*) AS n
    FROM submissions
    WHERE score BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT id_assessment, mean,
       CASE WHEN mean >= 70 THEN 'Easy' WHEN mean >= 50 THEN 'Medium' ELSE 'Hard' END
           AS difficulty_level
FROM statistics
