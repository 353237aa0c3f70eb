-- Early activity per enrolment key in the click log: clicks, distinct sites and
-- distinct days before course day 90 (negative days count, null days do not).
SELECT id_student, code_module, code_presentation,
       CAST(coalesce(sum(sum_click), 0) AS BIGINT) AS total_clicks_early,
       CAST(count(DISTINCT id_site) AS BIGINT) AS distinct_clicks_early,
       CAST(count(DISTINCT date) AS BIGINT) AS days_active_early
FROM student_vle
WHERE date < 90
GROUP BY id_student, code_module, code_presentation
