-- Per label of the training cohort of snapshot features: rows and n / (2 * n_c).
WITH labelled AS (
    SELECT *, CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk FROM student_info
), snap AS (
    WITH labelled AS (
        SELECT *,
               CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1
                    WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS is_at_risk
        FROM student_info
    ),
    activity AS (
        SELECT id_student, code_module, code_presentation,
               CAST(coalesce(sum(sum_click), 0) AS BIGINT) AS total_clicks_early,
               CAST(count(DISTINCT id_site) AS BIGINT) AS distinct_clicks_early,
               CAST(count(DISTINCT date) AS BIGINT) AS days_active_early
        FROM student_vle
        WHERE date < 90
        GROUP BY id_student, code_module, code_presentation
    ),
    submissions AS (
        SELECT sa.id_student, a.code_module, a.code_presentation, sa.date_submitted,
               CASE WHEN regexp_full_match(trim(sa.score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                    THEN TRY_CAST(trim(sa.score) AS DOUBLE) END AS score_num,
               CASE WHEN regexp_full_match(trim(a.date), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                    THEN TRY_CAST(trim(a.date) AS DOUBLE) END AS deadline
        FROM student_assessment sa
        JOIN assessments a ON sa.id_assessment = a.id_assessment
    ),
    assessment AS (
        SELECT id_student, code_module, code_presentation,
               avg(score_num) AS avg_score_early,
               CAST(count(*) AS BIGINT) AS num_assess_submitted_early
        FROM submissions
        WHERE deadline < 90 AND date_submitted < 90
        GROUP BY id_student, code_module, code_presentation
    )
    SELECT l.id_student, l.code_module, l.code_presentation, l.is_at_risk,
           CAST(coalesce(l.num_of_prev_attempts, 0) AS INTEGER) AS num_of_prev_attempts,
           l.studied_credits, l.gender, l.region, l.highest_education, l.imd_band, l.age_band, l.disability,
           coalesce(v.total_clicks_early, 0) AS total_clicks_early,
           coalesce(v.distinct_clicks_early, 0) AS distinct_clicks_early,
           coalesce(v.days_active_early, 0) AS days_active_early,
           coalesce(s.avg_score_early, 0.0) AS avg_score_early,
           coalesce(s.num_assess_submitted_early, 0) AS num_assess_submitted_early
    FROM labelled l
    LEFT JOIN activity v
      ON l.id_student = v.id_student AND l.code_module = v.code_module AND l.code_presentation = v.code_presentation
    LEFT JOIN assessment s
      ON l.id_student = s.id_student AND l.code_module = s.code_module AND l.code_presentation = s.code_presentation
    WHERE l.is_at_risk IS NOT NULL AND l.studied_credits IS NOT NULL
), counts AS (
    SELECT is_at_risk, count(*) AS rows FROM snap WHERE code_presentation LIKE '%2013%' GROUP BY is_at_risk
)
SELECT CAST(is_at_risk AS INTEGER) AS is_at_risk, CAST(rows AS BIGINT) AS rows,
       CAST(sum(rows) OVER () AS DOUBLE) / (2 * rows) AS weight
FROM counts
