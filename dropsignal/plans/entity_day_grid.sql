-- Every distinct labelled enrolment key with every course day 0..90.
WITH labelled AS (
    SELECT *, CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk FROM student_info
), keys AS (
    SELECT DISTINCT id_student, code_module, code_presentation FROM labelled WHERE is_at_risk IS NOT NULL
)
SELECT k.id_student, k.code_module, k.code_presentation, CAST(d.date AS INTEGER) AS date
FROM keys k CROSS JOIN (SELECT range AS date FROM range(0, 91)) d
