-- Submissions that count in the difficulty ratings.
SELECT id_assessment, id_student, score FROM submissions WHERE score BETWEEN 0 AND 100
