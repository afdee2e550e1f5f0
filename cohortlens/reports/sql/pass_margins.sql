-- Distance of every submission from the pass mark.
SELECT id_assessment, id_student, score, score - 40 AS margin FROM submissions
