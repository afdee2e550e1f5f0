-- Scores per ten-point band.
WITH scored AS (
    SELECT id_assessment, score
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id_assessment) >= 10
),
banded AS (
    SELECT id_assessment, least(score, 99) AS score, unnest(range(0, 100, 10))::INT AS band_start
    FROM scored
)
SELECT id_assessment, band_start,
       count(*) FILTER (score >= band_start AND score < band_start + 10) AS num_submissions,
       100 * count(*) FILTER (score < band_start + 10) / count(*) AS cumulative_percent
FROM banded
GROUP BY id_assessment, band_start
