-- The at-risk label of every enrolment row: exact 'Withdrawn'/'Fail' is 1,
-- exact 'Pass'/'Distinction' is 0, anything else null.
SELECT id_student, code_module, code_presentation, final_result,
       CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1
                 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk
FROM student_info
