-- The first 500 test enrolments (one labelled row, known studied credits) in key order.
WITH labelled AS (
    SELECT *, CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk FROM student_info
), rows_ AS (
    SELECT *, count(*) OVER (PARTITION BY id_student, code_module, code_presentation) AS n
    FROM labelled WHERE is_at_risk IS NOT NULL
), keys AS (
    SELECT id_student, code_module, code_presentation FROM rows_
    WHERE n = 1 AND studied_credits IS NOT NULL AND code_presentation LIKE '%2014%'
      AND code_presentation NOT LIKE '%2013%'
)
SELECT CAST(row_number() OVER (ORDER BY id_student, code_module, code_presentation) AS INTEGER) AS position,
       id_student, code_module, code_presentation
FROM keys
ORDER BY position
LIMIT 500
