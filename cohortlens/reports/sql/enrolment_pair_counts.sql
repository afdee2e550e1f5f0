-- The actual pairs behind each mean score, and the rows on either side of them.
WITH work AS (
    SELECT id_student, row_number() OVER () AS work_row
    FROM submissions
    WHERE score > 0 OR isnan(score)
),
places AS (
    SELECT id_student, code_module, code_presentation, row_number() OVER () AS place_row
    FROM enrolments
)
SELECT id_student, code_module, code_presentation,
       count(DISTINCT work_row) AS scored, count(DISTINCT place_row) AS copies, count(*) AS pairs
FROM work JOIN places USING (id_student)
GROUP BY ALL
