-- Long-form one-hot indicators of labelled rows: per category column, levels are
-- its distinct non-null values sorted by code point with the first dropped.
WITH labelled AS (
    SELECT * FROM (SELECT *, CAST(CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 WHEN final_result IN ('Pass', 'Distinction') THEN 0 END AS INTEGER) AS is_at_risk FROM student_info) l WHERE is_at_risk IS NOT NULL
), long_ AS (
    SELECT id_student, code_module, code_presentation, 'gender' AS col, gender AS v FROM labelled
    UNION ALL SELECT id_student, code_module, code_presentation, 'region', region FROM labelled
    UNION ALL SELECT id_student, code_module, code_presentation, 'highest_education', highest_education FROM labelled
    UNION ALL SELECT id_student, code_module, code_presentation, 'imd_band', imd_band FROM labelled
    UNION ALL SELECT id_student, code_module, code_presentation, 'age_band', age_band FROM labelled
    UNION ALL SELECT id_student, code_module, code_presentation, 'disability', disability FROM labelled
), levels AS (
    SELECT col, v AS level FROM (
        SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY v) AS rn
        FROM (SELECT DISTINCT col, v FROM long_ WHERE v IS NOT NULL) d
    ) r WHERE rn > 1
)
SELECT l.id_student, l.code_module, l.code_presentation, l.col || '_' || lv.level AS indicator,
       CAST(CASE WHEN l.v = lv.level THEN 1 ELSE 0 END AS INTEGER) AS value
FROM long_ l JOIN levels lv ON l.col = lv.col
