-- Enrolment keys held by more than one row, with the number of distinct whole rows.
WITH distinct_rows AS (
    SELECT id_student, code_module, code_presentation, count(*) AS n
    FROM (SELECT DISTINCT * FROM student_info) d
    GROUP BY id_student, code_module, code_presentation
), copies AS (
    SELECT id_student, code_module, code_presentation, count(*) AS copies
    FROM student_info
    GROUP BY id_student, code_module, code_presentation
    HAVING count(*) > 1
)
SELECT c.id_student, c.code_module, c.code_presentation,
       CAST(c.copies AS BIGINT) AS copies, CAST(d.n AS BIGINT) AS distinct_rows, d.n > 1 AS conflicting
FROM copies c
JOIN distinct_rows d
  ON c.id_student = d.id_student AND c.code_module = d.code_module AND c.code_presentation = d.code_presentation
