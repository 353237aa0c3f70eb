-- Mean and population deviation (1 where 0) of each daily channel over all 91 days
-- of every training enrolment with one labelled row and known studied credits.
WITH labelled AS (
    SELECT *, CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk FROM student_info
), rows_ AS (
    SELECT *, count(*) OVER (PARTITION BY id_student, code_module, code_presentation) AS n
    FROM labelled WHERE is_at_risk IS NOT NULL
), keys AS (
    SELECT id_student, code_module, code_presentation FROM rows_
    WHERE n = 1 AND studied_credits IS NOT NULL AND code_presentation LIKE '%2013%'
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
    FROM student_assessment sa JOIN assessments a ON sa.id_assessment = a.id_assessment
), scores AS (
    SELECT id_student, code_module, code_presentation, date_submitted AS date, avg(score_num) AS daily_score_avg
    FROM submissions WHERE deadline IS NOT NULL AND date_submitted BETWEEN 0 AND 90
    GROUP BY id_student, code_module, code_presentation, date_submitted
), obs AS (
    SELECT CAST(coalesce(c.daily_clicks, 0) AS DOUBLE) AS x1, coalesce(s.daily_score_avg, 0.0) AS x2
    FROM keys k CROSS JOIN (SELECT range AS date FROM range(0, 91)) d
    LEFT JOIN clicks c ON k.id_student = c.id_student AND k.code_module = c.code_module
                      AND k.code_presentation = c.code_presentation AND d.date = c.date
    LEFT JOIN scores s ON k.id_student = s.id_student AND k.code_module = s.code_module
                      AND k.code_presentation = s.code_presentation AND d.date = s.date
)
SELECT 'daily_clicks' AS channel, avg(x1) AS mean,
       CASE WHEN coalesce(stddev_pop(x1), 0) = 0 THEN 1.0 ELSE stddev_pop(x1) END AS scale FROM obs
UNION ALL
SELECT 'daily_score_avg', avg(x2), CASE WHEN coalesce(stddev_pop(x2), 0) = 0 THEN 1.0 ELSE stddev_pop(x2) END FROM obs
