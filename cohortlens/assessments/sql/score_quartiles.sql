-- Box-plot figures from the sorted scores.
WITH scored AS (
    SELECT id_assessment, score
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id_assessment) >= 10
),
boxes AS (
    SELECT id_assessment, count(*) AS num_submissions, min(score) AS min_score,
           quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
           quantile_cont(score, 0.75) AS q3, max(score) AS max_score
    FROM scored
    GROUP BY ALL
)
SELECT boxes.*,
       count(*) FILTER (score < q1 - 1.5 * (q3 - q1) OR score > q3 + 1.5 * (q3 - q1)) AS outliers
FROM boxes JOIN scored USING (id_assessment)
GROUP BY ALL
