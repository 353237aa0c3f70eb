-- Rows, columns and distinct enrolments of the labelled rows, the snapshot rows
-- and the daily panel (91 rows per labelled row), overall and per cohort.
WITH labelled AS (
    SELECT * FROM (SELECT *, CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk FROM student_info) l WHERE is_at_risk IS NOT NULL
), datasets AS (
    SELECT 'labelled' AS dataset, 13 AS columns, 1 AS per_row, id_student, code_module, code_presentation FROM labelled
    UNION ALL
    SELECT 'snapshot', 17, 1, id_student, code_module, code_presentation FROM labelled WHERE studied_credits IS NOT NULL
    UNION ALL
    SELECT 'panel', 15, 91, id_student, code_module, code_presentation FROM labelled
), tagged AS (
    SELECT 'all' AS split, * FROM datasets
    UNION ALL SELECT 'train', * FROM datasets WHERE code_presentation LIKE '%2013%'
    UNION ALL SELECT 'test', * FROM datasets WHERE code_presentation LIKE '%2014%'
), frame AS (
    SELECT d.dataset, d.columns, s.split
    FROM (VALUES ('labelled', 13), ('snapshot', 17), ('panel', 15)) d(dataset, columns)
    CROSS JOIN (VALUES ('all'), ('train'), ('test')) s(split)
), agg AS (
    SELECT dataset, split, sum(per_row) AS rows,
           count(DISTINCT (id_student, code_module, code_presentation)) AS enrolments
    FROM tagged GROUP BY dataset, split
)
SELECT f.dataset, f.split, CAST(coalesce(a.rows, 0) AS BIGINT) AS rows, CAST(f.columns AS INTEGER) AS columns,
       CAST(coalesce(a.enrolments, 0) AS BIGINT) AS enrolments
FROM frame f LEFT JOIN agg a ON f.dataset = a.dataset AND f.split = a.split
