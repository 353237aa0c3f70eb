-- 100 training enrolments (one labelled row, known studied credits), drawn by the
-- smallest SHA-256 of the seed and key joined with \x01, ties broken by key.
WITH labelled AS (
    SELECT *, CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk FROM student_info
), rows_ AS (
    SELECT *, count(*) OVER (PARTITION BY id_student, code_module, code_presentation) AS n
    FROM labelled WHERE is_at_risk IS NOT NULL
), keys AS (
    SELECT id_student, code_module, code_presentation FROM rows_
    WHERE n = 1 AND studied_credits IS NOT NULL AND code_presentation LIKE '%2013%'
)
SELECT id_student, code_module, code_presentation
FROM keys
ORDER BY sha256(concat_ws(chr(1), '42', CAST(id_student AS VARCHAR), code_module, code_presentation)),
         id_student, code_module, code_presentation
LIMIT 100
