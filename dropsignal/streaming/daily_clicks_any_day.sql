-- Daily click totals per enrolment key and every non-null course day.
SELECT id_student, code_module, code_presentation, date,
       CAST(coalesce(sum(sum_click), 0) AS BIGINT) AS daily_clicks
FROM student_vle
WHERE date IS NOT NULL
GROUP BY id_student, code_module, code_presentation, date
