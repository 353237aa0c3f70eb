-- Long-form scaled forest features of every training and test snapshot row:
-- (x - training mean) / training population deviation (1 where 0), with the
-- balanced class weight of the row's label on training rows and null on test rows.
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
), rows_ AS (
    SELECT *, CASE WHEN code_presentation LIKE '%2013%' THEN 'train'
                   WHEN code_presentation LIKE '%2014%' THEN 'test' END AS cohort
    FROM snap WHERE code_presentation LIKE '%2013%' OR code_presentation LIKE '%2014%'
), levels AS (
    SELECT col, level FROM (
        SELECT col, v AS level, row_number() OVER (PARTITION BY col ORDER BY v) AS rn
        FROM (
            SELECT DISTINCT col, v FROM (
                SELECT 'gender' AS col, gender AS v FROM labelled WHERE is_at_risk IS NOT NULL
                UNION ALL SELECT 'region', region FROM labelled WHERE is_at_risk IS NOT NULL
                UNION ALL SELECT 'highest_education', highest_education FROM labelled WHERE is_at_risk IS NOT NULL
                UNION ALL SELECT 'imd_band', imd_band FROM labelled WHERE is_at_risk IS NOT NULL
                UNION ALL SELECT 'age_band', age_band FROM labelled WHERE is_at_risk IS NOT NULL
                UNION ALL SELECT 'disability', disability FROM labelled WHERE is_at_risk IS NOT NULL
            ) a WHERE v IS NOT NULL
        ) d
    ) r WHERE rn > 1
), long_ AS (
    SELECT id_student, code_module, code_presentation, cohort, is_at_risk, 'num_of_prev_attempts' AS feature, CAST(num_of_prev_attempts AS DOUBLE) AS x FROM rows_
    UNION ALL SELECT id_student, code_module, code_presentation, cohort, is_at_risk, 'studied_credits' AS feature, CAST(studied_credits AS DOUBLE) AS x FROM rows_
    UNION ALL SELECT id_student, code_module, code_presentation, cohort, is_at_risk, 'total_clicks_early' AS feature, CAST(total_clicks_early AS DOUBLE) AS x FROM rows_
    UNION ALL SELECT id_student, code_module, code_presentation, cohort, is_at_risk, 'distinct_clicks_early' AS feature, CAST(distinct_clicks_early AS DOUBLE) AS x FROM rows_
    UNION ALL SELECT id_student, code_module, code_presentation, cohort, is_at_risk, 'days_active_early' AS feature, CAST(days_active_early AS DOUBLE) AS x FROM rows_
    UNION ALL SELECT id_student, code_module, code_presentation, cohort, is_at_risk, 'avg_score_early' AS feature, avg_score_early AS x FROM rows_
    UNION ALL SELECT id_student, code_module, code_presentation, cohort, is_at_risk, 'num_assess_submitted_early' AS feature, CAST(num_assess_submitted_early AS DOUBLE) AS x FROM rows_
    UNION ALL
    SELECT t.id_student, t.code_module, t.code_presentation, t.cohort, t.is_at_risk, lv.col || '_' || lv.level,
           CASE WHEN (CASE lv.col WHEN 'gender' THEN t.gender WHEN 'region' THEN t.region
                                  WHEN 'highest_education' THEN t.highest_education WHEN 'imd_band' THEN t.imd_band
                                  WHEN 'age_band' THEN t.age_band ELSE t.disability END) = lv.level
                THEN 1.0 ELSE 0.0 END
    FROM rows_ t CROSS JOIN levels lv
), stats AS (
    SELECT feature, avg(x) AS mean,
           CASE WHEN stddev_pop(x) = 0 OR stddev_pop(x) IS NULL THEN 1.0 ELSE stddev_pop(x) END AS scale
    FROM long_ WHERE cohort = 'train' GROUP BY feature
), counts AS (
    SELECT is_at_risk, count(*) AS n FROM rows_ WHERE cohort = 'train' GROUP BY is_at_risk
), weights AS (
    SELECT is_at_risk, CAST(sum(n) OVER () AS DOUBLE) / (2 * n) AS weight FROM counts
)
SELECT l.id_student, l.code_module, l.code_presentation, l.cohort, CAST(l.is_at_risk AS INTEGER) AS is_at_risk,
       l.feature, (l.x - s.mean) / s.scale AS value,
       CASE WHEN l.cohort = 'train' THEN w.weight END AS weight
FROM long_ l
JOIN stats s ON l.feature = s.feature
LEFT JOIN weights w ON l.is_at_risk = w.is_at_risk
