-- How students whose first try failed fared on the second.
WITH enrolled AS (
    SELECT id_student, code_module, code_presentation,
           coalesce(bool_or(final_result IN ('Pass', 'Distinction')), false) AS succeeded,
           coalesce(bool_or(final_result IN ('Fail', 'Withdrawn')), false) AS fell_short
    FROM enrolments
    WHERE id_student IS NOT NULL AND code_module IS NOT NULL AND code_presentation IS NOT NULL
    GROUP BY id_student, code_module, code_presentation
),
first_tries AS (
    SELECT code_module, succeeded, fell_short,
           lead(succeeded) OVER tries AS second_succeeded,
           lead(starts_on) OVER tries - starts_on AS wait
    FROM enrolled JOIN course_runs USING (code_module, code_presentation)
    WHERE starts_on IS NOT NULL
    WINDOW tries AS (PARTITION BY id_student, code_module ORDER BY starts_on, code_presentation)
    QUALIFY row_number() OVER tries = 1
)
SELECT code_module, count(*) AS unsuccessful, count(wait) AS retook,
       count(*) FILTER (second_succeeded) AS succeeded, avg(wait) AS mean_wait_days
FROM first_tries
WHERE fell_short AND NOT first_tries.succeeded
GROUP BY code_module
