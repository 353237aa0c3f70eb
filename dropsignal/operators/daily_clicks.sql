-- Clicks per enrolment key and course day up to and including day 90.
SELECT id_student, code_module, code_presentation, date,
       CAST(coalesce(sum(sum_click), 0) AS BIGINT) AS daily_clicks
FROM student_vle
WHERE date <= 90
GROUP BY id_student, code_module, code_presentation, date
