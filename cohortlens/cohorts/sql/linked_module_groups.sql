-- Links between modules and the groups that their transitive closure forms.
WITH RECURSIVE taken AS (
    SELECT DISTINCT id_student, code_module
    FROM submissions JOIN assessment_catalog USING (id_assessment)
    WHERE score BETWEEN 0 AND 100 AND weight > 0 AND weight <= 100
),
linked AS (
    SELECT a.code_module, b.code_module AS other
    FROM taken a JOIN taken b ON a.id_student = b.id_student AND a.code_module <> b.code_module
    GROUP BY ALL
    HAVING count(*) >= 10
),
reach (code_module, reached) AS (
    SELECT DISTINCT code_module, code_module FROM assessment_catalog WHERE code_module IS NOT NULL
    UNION
    SELECT reach.code_module, other FROM reach JOIN linked ON linked.code_module = reached
)
SELECT code_module,
       (SELECT count(*) FROM linked WHERE linked.code_module = reach.code_module) AS links,
       min(reached) AS group_module, count(*) AS group_size
FROM reach
GROUP BY code_module
