-- Share of each label among labelled enrolment rows, overall and per cohort.
WITH labelled AS (
    SELECT code_presentation,
           CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1
                WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS is_at_risk
    FROM student_info
), splits AS (
    SELECT 'all' AS split, is_at_risk FROM labelled WHERE is_at_risk IS NOT NULL
    UNION ALL
    SELECT 'train', is_at_risk FROM labelled WHERE is_at_risk IS NOT NULL AND code_presentation LIKE '%2013%'
    UNION ALL
    SELECT 'test', is_at_risk FROM labelled WHERE is_at_risk IS NOT NULL AND code_presentation LIKE '%2014%'
), counts AS (
    SELECT split, is_at_risk, count(*) AS rows FROM splits GROUP BY split, is_at_risk
)
SELECT split, CAST(is_at_risk AS INTEGER) AS is_at_risk, CAST(rows AS BIGINT) AS rows,
       rows / sum(rows) OVER (PARTITION BY split) AS share
FROM counts
