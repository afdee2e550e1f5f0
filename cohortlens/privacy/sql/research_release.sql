-- Released enrolments under the trial key, whose two padded blocks are written out in hexadecimal.
WITH sized AS (
    SELECT *, count(DISTINCT id_student) OVER (
               PARTITION BY code_module, code_presentation, gender, age_band, highest_education
           ) > 5 AS is_common
    FROM enrolments
    WHERE id_student IS NOT NULL
),
masked AS (
    SELECT id_student, code_module, code_presentation,
           if(is_common, gender, NULL) AS gender,
           if(is_common, age_band, NULL) AS age_band,
           if(is_common, highest_education, NULL) AS highest_education,
           final_result
    FROM sized
),
released AS (
    FROM masked
    QUALIFY count(DISTINCT id_student) OVER (
        PARTITION BY code_module, code_presentation, gender, age_band, highest_education
    ) > 5
),
work AS (
    SELECT id_student, count(*) AS n FROM submissions GROUP BY ALL
)
SELECT sha256(
           unhex('2e3930393d2f39716e6c6e69' || repeat('5c', 52))
           || unhex(sha256(
               unhex('44535a535745531b04060403' || repeat('36', 52)) || encode(id_student::VARCHAR)
           ))
       ) AS pseudonym,
       code_module, code_presentation, gender, age_band, highest_education, final_result,
       coalesce(n, 0) AS submission_rows
FROM released LEFT JOIN work USING (id_student)
