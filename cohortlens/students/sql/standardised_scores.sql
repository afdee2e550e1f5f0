-- T-score and mid-rank percentile of each mark.
WITH marks AS (
    SELECT id_assessment, id_student, max(score) AS mark
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL AND id_student IS NOT NULL
    GROUP BY ALL
)
SELECT id_assessment, id_student, mark,
       CASE WHEN min(mark) OVER item < max(mark) OVER item
           THEN 50 + 10 * (mark - avg(mark) OVER item) / stddev_samp(mark) OVER item
       END AS t_score,
       100 * (rank() OVER (item ORDER BY mark) - 1 + count(*) OVER same / 2) / count(*) OVER item
           AS percentile_rank
FROM marks
WINDOW item AS (PARTITION BY id_assessment), same AS (PARTITION BY id_assessment, mark)
QUALIFY count(*) OVER item >= 10
