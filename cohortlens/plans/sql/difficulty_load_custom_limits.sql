-- Difficulty ratings for scores from 1 to 110, any size, and bounds 45 and 65.
WITH statistics AS (
    SELECT id_assessment, avg(score) AS mean, stddev_samp(score) AS deviation, count(*) AS n
    FROM submissions
    WHERE score BETWEEN 1 AND 110
    GROUP BY ALL
)
SELECT id_assessment,
       round(mean::DECIMAL(18, 11), 2)::DOUBLE AS avg_score,
       round(deviation::DECIMAL(18, 11), 2)::DOUBLE AS score_stddev,
       n::INT AS num_submissions,
       CASE WHEN mean >= 65 THEN 'Easy' WHEN mean >= 45 THEN 'Medium' ELSE 'Hard' END
           AS difficulty_level
FROM statistics
WHERE id_assessment IS NOT NULL
