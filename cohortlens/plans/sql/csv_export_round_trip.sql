-- The catalog with null text blank.
SELECT id_assessment, coalesce(code_module, '') AS code_module, due_day, weight,
       coalesce(title, '') AS title
FROM assessment_catalog
