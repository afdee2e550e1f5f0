-- First and last scores of students with several attempts.
WITH attempts AS (
    SELECT DISTINCT id_assessment, id_student, submitted_at, score
    FROM submissions
    WHERE score BETWEEN 0 AND 100
      AND id_assessment IS NOT NULL AND id_student IS NOT NULL AND submitted_at IS NOT NULL
),
resubmitted AS (
    SELECT id_assessment, id_student,
           first(score ORDER BY submitted_at, score) AS first_score,
           last(score ORDER BY submitted_at, score) AS last_score
    FROM attempts
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT id_assessment, count(*) AS resubmitters,
       avg(first_score) AS first_mean, avg(last_score) AS last_mean,
       count(*) FILTER (last_score > first_score) AS improved,
       count(*) FILTER (first_score < 40 AND last_score >= 40) AS rescued
FROM resubmitted
GROUP BY ALL
