-- Labelled enrolment rows with attempts zero-filled; rows without studied credits dropped.
SELECT * FROM (
    SELECT id_student, code_module, code_presentation, gender, region, highest_education,
           imd_band, age_band, CAST(coalesce(num_of_prev_attempts, 0) AS INTEGER) AS num_of_prev_attempts,
           studied_credits, disability,
           CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1
                     WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk
    FROM student_info
) l
WHERE is_at_risk IS NOT NULL AND studied_credits IS NOT NULL
