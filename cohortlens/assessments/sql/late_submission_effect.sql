-- Late and punctual work per module and assessment type.
WITH work AS (
    SELECT code_module, assessment_type, score, date_submitted::BIGINT - due_day AS delay
    FROM submissions JOIN assessment_catalog USING (id_assessment)
    WHERE score BETWEEN 0 AND 100 AND delay IS NOT NULL AND is_banked IS DISTINCT FROM 1
)
SELECT code_module, assessment_type,
       count(*) FILTER (delay <= 0) AS on_time, count(*) FILTER (delay > 0) AS late,
       avg(score) FILTER (delay <= 0) AS on_time_mean, avg(score) FILTER (delay > 0) AS late_mean,
       avg(delay) FILTER (delay > 0) AS mean_days_late
FROM work
GROUP BY ALL
