-- Weekly Kaplan-Meier retention per module.
WITH enrolled AS (
    SELECT id_student, code_module, code_presentation,
           min(date_unregistration) AS leaving_day
    FROM enrolments
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
    GROUP BY id_student, code_module, code_presentation
),
endings AS (
    SELECT code_module, coalesce(leaving_day <= length_days, false) AS left_early,
           CASE WHEN left_early THEN greatest(leaving_day, 0) ELSE length_days END // 7 AS last_week
    FROM enrolled JOIN course_runs USING (code_module, code_presentation)
    WHERE length_days > 0
),
weeks AS (
    SELECT code_module, week, count(*) AS at_risk,
           count(*) FILTER (left_early AND last_week = week) AS withdrew
    FROM (SELECT DISTINCT code_module, last_week AS week FROM endings WHERE left_early)
    JOIN endings USING (code_module)
    WHERE last_week >= week
    GROUP BY ALL
)
SELECT *, product(1 - withdrew / at_risk) OVER (PARTITION BY code_module ORDER BY week) AS retained
FROM weeks
