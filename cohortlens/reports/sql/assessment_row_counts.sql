-- Rows per assessment and, if there are any, in all.
SELECT id_assessment, false AS is_total, count(*) AS total_rows FROM submissions GROUP BY 1
UNION ALL
SELECT NULL, true, count(*) FROM submissions HAVING count(*) > 0
