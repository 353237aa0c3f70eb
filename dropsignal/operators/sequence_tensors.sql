-- Scaled daily channels of each training and test enrolment with one labelled row
-- and known studied credits: (x - mean) / deviation per channel, statistics pooled
-- over all days of all training enrolments (deviation 1 where 0), day order kept.
WITH labelled AS (
    SELECT *, CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk FROM student_info
), rows_ AS (
    SELECT *, count(*) OVER (PARTITION BY id_student, code_module, code_presentation) AS n
    FROM labelled WHERE is_at_risk IS NOT NULL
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
), daily AS (
    SELECT r.id_student, r.code_module, r.code_presentation, r.is_at_risk, r.studied_credits, d.date,
           CAST(coalesce(c.daily_clicks, 0) AS BIGINT) AS daily_clicks,
           coalesce(s.daily_score_avg, 0.0) AS daily_score_avg
    FROM rows_ r
    CROSS JOIN (SELECT range AS date FROM range(0, 91)) d
    LEFT JOIN clicks c ON r.id_student = c.id_student AND r.code_module = c.code_module
                      AND r.code_presentation = c.code_presentation AND d.date = c.date
    LEFT JOIN scores s ON r.id_student = s.id_student AND r.code_module = s.code_module
                      AND r.code_presentation = s.code_presentation AND d.date = s.date
    WHERE r.n = 1
), cohorted AS (
    SELECT *, CASE WHEN code_presentation LIKE '%2013%' THEN 'train'
                   WHEN code_presentation LIKE '%2014%' THEN 'test' END AS cohort
    FROM daily
    WHERE studied_credits IS NOT NULL AND (code_presentation LIKE '%2013%' OR code_presentation LIKE '%2014%')
), stats AS (
    SELECT avg(CAST(daily_clicks AS DOUBLE)) AS click_mean,
           CASE WHEN coalesce(stddev_pop(CAST(daily_clicks AS DOUBLE)), 0) = 0 THEN 1.0
                ELSE stddev_pop(CAST(daily_clicks AS DOUBLE)) END AS click_scale,
           avg(daily_score_avg) AS score_mean,
           CASE WHEN coalesce(stddev_pop(daily_score_avg), 0) = 0 THEN 1.0
                ELSE stddev_pop(daily_score_avg) END AS score_scale
    FROM cohorted WHERE cohort = 'train'
)
SELECT c.id_student, c.code_module, c.code_presentation, c.cohort,
       list((CAST(c.daily_clicks AS DOUBLE) - s.click_mean) / s.click_scale ORDER BY c.date) AS clicks,
       list((c.daily_score_avg - s.score_mean) / s.score_scale ORDER BY c.date) AS scores,
       c.is_at_risk
FROM cohorted c CROSS JOIN stats s
GROUP BY c.id_student, c.code_module, c.code_presentation, c.cohort, c.is_at_risk
