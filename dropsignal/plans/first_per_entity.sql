-- The static row and label of each enrolment key with exactly one labelled row.
WITH labelled AS (
    SELECT *, CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk FROM student_info
), rows_ AS (
    SELECT *, count(*) OVER (PARTITION BY id_student, code_module, code_presentation) AS n
    FROM labelled WHERE is_at_risk IS NOT NULL
)
SELECT id_student, code_module, code_presentation, is_at_risk,
       CAST(coalesce(num_of_prev_attempts, 0) AS INTEGER) AS num_of_prev_attempts,
       studied_credits, gender, region, highest_education, imd_band, age_band, disability
FROM rows_ WHERE n = 1
