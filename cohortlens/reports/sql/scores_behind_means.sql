-- Submissions that count in the means.
SELECT id_assessment, id_student, score FROM submissions WHERE score > 0 OR isnan(score)
