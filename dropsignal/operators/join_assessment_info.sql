-- Every submission with its assessment's module, presentation and deadline text.
SELECT sa.id_assessment, sa.id_student, sa.date_submitted, sa.is_banked, sa.score,
       a.code_module, a.code_presentation, a.date
FROM student_assessment sa
LEFT JOIN assessments a ON sa.id_assessment = a.id_assessment
