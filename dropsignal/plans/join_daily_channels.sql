-- The labelled enrolment-by-day grid with daily clicks and mean score, zero-filled.
WITH labelled AS (
    SELECT *, CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk FROM student_info
), keys AS (
    SELECT DISTINCT id_student, code_module, code_presentation FROM labelled WHERE is_at_risk IS NOT NULL
), grid AS (
    SELECT k.*, CAST(d.date AS INTEGER) AS date FROM keys k CROSS JOIN (SELECT range AS date FROM range(0, 91)) d
), clicks AS (
    SELECT id_student, code_module, code_presentation, date, sum(sum_click) AS daily_clicks
    FROM student_vle WHERE date BETWEEN 0 AND 90
    GROUP BY id_student, code_module, code_presentation, date
), submissions AS (
    SELECT sa.id_student, a.code_module, a.code_presentation, sa.date_submitted,
           CASE WHEN regexp_full_match(trim(sa.score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trim(sa.score) AS DOUBLE) END AS score_num,
           CASE WHEN regexp_full_match(trim(a.date), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trim(a.date) AS DOUBLE) END AS deadline
    FROM student_assessment sa
    JOIN assessments a ON sa.id_assessment = a.id_assessment
), scores AS (
    SELECT id_student, code_module, code_presentation, date_submitted AS date, avg(score_num) AS daily_score_avg
    FROM submissions WHERE deadline IS NOT NULL AND date_submitted BETWEEN 0 AND 90
    GROUP BY id_student, code_module, code_presentation, date_submitted
)
SELECT g.id_student, g.code_module, g.code_presentation, g.date,
       CAST(coalesce(c.daily_clicks, 0) AS BIGINT) AS daily_clicks,
       coalesce(s.daily_score_avg, 0.0) AS daily_score_avg
FROM grid g
LEFT JOIN clicks c ON g.id_student = c.id_student AND g.code_module = c.code_module
                  AND g.code_presentation = c.code_presentation AND g.date = c.date
LEFT JOIN scores s ON g.id_student = s.id_student AND g.code_module = s.code_module
                  AND g.code_presentation = s.code_presentation AND g.date = s.date
