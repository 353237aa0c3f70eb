-- Per cohort: scored enrolment rows (labelled, studied credits known), how many
-- had unregistered before course day 90, and the at-risk rate of those and the rest.
WITH scored AS (
    SELECT id_student, code_module, code_presentation,
           CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1
                WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS is_at_risk,
           CASE WHEN code_presentation LIKE '%2013%' THEN 'train'
                WHEN code_presentation LIKE '%2014%' THEN 'test'
                ELSE 'none' END AS cohort
    FROM student_info
    WHERE studied_credits IS NOT NULL
),
registration AS (
    SELECT id_student, code_module, code_presentation, min(date_unregistration) AS date_unregistration
    FROM student_registration
    GROUP BY id_student, code_module, code_presentation
),
flagged AS (
    SELECT s.cohort, s.is_at_risk,
           coalesce(r.date_unregistration < 90, false) AS withdrawn_early
    FROM scored s
    LEFT JOIN registration r
      ON s.id_student = r.id_student AND s.code_module = r.code_module
     AND s.code_presentation = r.code_presentation
    WHERE s.is_at_risk IS NOT NULL
)
SELECT cohort,
       CAST(count(*) AS BIGINT) AS enrolments,
       CAST(sum(CASE WHEN withdrawn_early THEN 1 ELSE 0 END) AS BIGINT) AS withdrawn_before_day,
       avg(CASE WHEN withdrawn_early THEN 1.0 ELSE 0.0 END) AS withdrawn_share,
       avg(CASE WHEN withdrawn_early THEN CAST(is_at_risk AS DOUBLE) END) AS at_risk_rate_withdrawn,
       avg(CASE WHEN NOT withdrawn_early THEN CAST(is_at_risk AS DOUBLE) END) AS at_risk_rate_rest
FROM flagged
GROUP BY cohort
