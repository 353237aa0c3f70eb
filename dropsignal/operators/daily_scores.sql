-- Mean numeric score per enrolment and submission day (as date), up to day 90,
-- over submissions whose assessment has a known numeric deadline.
WITH submissions AS (
    SELECT sa.id_student, a.code_module, a.code_presentation, sa.date_submitted,
           CASE WHEN regexp_full_match(trim(sa.score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trim(sa.score) AS DOUBLE) END AS score_num,
           CASE WHEN regexp_full_match(trim(a.date), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trim(a.date) AS DOUBLE) END AS deadline
    FROM student_assessment sa
    JOIN assessments a ON sa.id_assessment = a.id_assessment
)
SELECT id_student, code_module, code_presentation, date_submitted AS date,
       avg(score_num) AS daily_score_avg
FROM submissions
WHERE deadline IS NOT NULL AND date_submitted <= 90
GROUP BY id_student, code_module, code_presentation, date_submitted
