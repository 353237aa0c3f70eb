-- Mean numeric score and submission count per enrolment, over submissions handed
-- in and due before course day 90, keyed by the assessment's module and presentation.
WITH submissions AS (
    SELECT sa.id_student, a.code_module, a.code_presentation, sa.date_submitted,
           CASE WHEN regexp_full_match(trim(sa.score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trim(sa.score) AS DOUBLE) END AS score_num,
           CASE WHEN regexp_full_match(trim(a.date), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trim(a.date) AS DOUBLE) END AS deadline
    FROM student_assessment sa
    JOIN assessments a ON sa.id_assessment = a.id_assessment
)
SELECT id_student, code_module, code_presentation,
       avg(score_num) AS avg_score_early,
       CAST(count(*) AS BIGINT) AS num_assess_submitted_early
FROM submissions
WHERE deadline < 90 AND date_submitted < 90
GROUP BY id_student, code_module, code_presentation
