-- The catalog as it was: the file keeps every character, and tells null from empty text.
SELECT id_assessment, code_module, code_presentation, assessment_type, due_day, weight, title
FROM assessment_catalog
