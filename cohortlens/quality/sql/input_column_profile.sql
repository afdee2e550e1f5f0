-- Nulls, distinct values and the heaviest value of each input column.
WITH columns (table_name, column_name) AS (
    VALUES ('submissions', 'id_assessment'),
           ('submissions', 'id_student'),
           ('submissions', 'score'),
           ('enrolments', 'id_student'),
           ('enrolments', 'code_module'),
           ('enrolments', 'code_presentation')
),
counts (table_name, column_name, is_null, n) AS (
    SELECT 'submissions', 'id_assessment', id_assessment IS NULL, count(*)
    FROM submissions GROUP BY id_assessment
    UNION ALL
    SELECT 'submissions', 'id_student', id_student IS NULL, count(*)
    FROM submissions GROUP BY id_student
    UNION ALL
    SELECT 'submissions', 'score', score IS NULL, count(*)
    FROM submissions GROUP BY score
    UNION ALL
    SELECT 'enrolments', 'id_student', id_student IS NULL, count(*)
    FROM enrolments GROUP BY id_student
    UNION ALL
    SELECT 'enrolments', 'code_module', code_module IS NULL, count(*)
    FROM enrolments GROUP BY code_module
    UNION ALL
    SELECT 'enrolments', 'code_presentation', code_presentation IS NULL, count(*)
    FROM enrolments GROUP BY code_presentation
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (is_null), 0)::BIGINT AS null_count,
       count(n) FILTER (NOT is_null) AS distinct_count,
       coalesce(max(n) FILTER (NOT is_null), 0) AS top_count
FROM columns LEFT JOIN counts USING (table_name, column_name)
GROUP BY ALL
