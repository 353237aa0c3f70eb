-- Every submission with its assessment's module, presentation and numeric deadline,
-- and its numeric score; text that is not a plain decimal number becomes null.
SELECT sa.id_assessment, sa.id_student, a.code_module, a.code_presentation, sa.date_submitted,
       CASE WHEN regexp_full_match(trim(sa.score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(sa.score) AS DOUBLE) END AS score_num,
       CASE WHEN regexp_full_match(trim(a.date), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(a.date) AS DOUBLE) END AS deadline
FROM student_assessment sa
LEFT JOIN assessments a ON sa.id_assessment = a.id_assessment
