-- Ratings that differ from those over the submissions before 2024.
WITH old AS (
    SELECT id_assessment, count(*) AS old_count, avg(score) AS mean,
           CASE WHEN mean >= 70 THEN 'Easy' WHEN mean >= 50 THEN 'Medium' ELSE 'Hard' END
               AS old_level
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL
      AND submitted_at < TIMESTAMP '2024-01-01'
    GROUP BY id_assessment
    HAVING count(*) >= 10
),
new AS (
    SELECT id_assessment, count(*) AS new_count, avg(score) AS mean,
           CASE WHEN mean >= 70 THEN 'Easy' WHEN mean >= 50 THEN 'Medium' ELSE 'Hard' END
               AS new_level
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL
    GROUP BY id_assessment
    HAVING count(*) >= 10
)
SELECT id_assessment,
       CASE
           WHEN old_count IS NULL THEN 'added'
           WHEN old_level <> new_level THEN 'relabelled'
           ELSE 'updated'
       END AS change,
       old_count, new_count, old_level, new_level
FROM new LEFT JOIN old USING (id_assessment)
WHERE old_count IS DISTINCT FROM new_count
