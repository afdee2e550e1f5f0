-- Enrolments whose recorded result disagrees with itself or with the weighted grade.
WITH marks AS (
    SELECT id_assessment, id_student, max(score) AS mark
    FROM submissions
    WHERE score BETWEEN 0 AND 100 AND id_assessment IS NOT NULL AND id_student IS NOT NULL
    GROUP BY ALL
),
results AS (
    SELECT id_student, code_module, code_presentation,
           bool_or(final_result IN ('Pass', 'Distinction')) AS says_pass,
           bool_or(final_result = 'Fail') AS says_fail
    FROM enrolments
    WHERE id_student IS NOT NULL
    GROUP BY ALL
)
SELECT id_student, code_module, code_presentation,
       round(sum(weight * coalesce(mark, 0)) / sum(weight), 10) AS grade,
       CASE
           WHEN says_pass AND says_fail THEN 'conflicting_results'
           WHEN says_pass AND grade < 40 THEN 'passed_below_mark'
           WHEN says_fail AND grade >= 40 THEN 'failed_above_mark'
       END AS finding
FROM results
JOIN assessment_catalog USING (code_module, code_presentation)
LEFT JOIN marks USING (id_assessment, id_student)
WHERE weight > 0 AND weight <= 100
GROUP BY id_student, code_module, code_presentation, says_pass, says_fail
HAVING finding IS NOT NULL
