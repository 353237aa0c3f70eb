-- Each snapshot feature row once per cohort it belongs to: 'train' (2013), 'test' (2014); null if neither.
WITH labelled AS (
    SELECT *, CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk FROM student_info
),
snapshot AS (
    SELECT id_student, code_module, code_presentation, is_at_risk FROM labelled
    WHERE is_at_risk IS NOT NULL AND studied_credits IS NOT NULL
)
SELECT *, 'train' AS cohort FROM snapshot WHERE code_presentation LIKE '%2013%'
UNION ALL
SELECT *, 'test' FROM snapshot WHERE code_presentation LIKE '%2014%'
UNION ALL
SELECT *, NULL FROM snapshot WHERE code_presentation NOT LIKE '%2013%' AND code_presentation NOT LIKE '%2014%'
