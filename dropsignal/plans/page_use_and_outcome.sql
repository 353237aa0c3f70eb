-- Early visitors of each page, those at risk, and those expected to be from their active days.
WITH enrolments AS (
    SELECT id_student, code_module, code_presentation, MIN(CAST(final_result IN ('Withdrawn', 'Fail') AS INTEGER)) AS at_risk
    FROM student_info
    WHERE final_result IN ('Withdrawn', 'Fail', 'Pass', 'Distinction')
    GROUP BY ALL
    HAVING COUNT(DISTINCT final_result IN ('Withdrawn', 'Fail')) = 1
),
early AS (
    SELECT * FROM student_vle WHERE date < 90
),
active AS (
    SELECT id_student, code_module, code_presentation, at_risk, COUNT(DISTINCT v.date) AS days
    FROM enrolments LEFT JOIN early v USING (id_student, code_module, code_presentation)
    GROUP BY ALL
),
expected AS (
    SELECT *, AVG(at_risk) OVER (PARTITION BY code_module, code_presentation, days) AS share FROM active
),
visits AS (
    SELECT DISTINCT id_student, code_module, code_presentation, id_site FROM early
)
SELECT code_module, code_presentation, id_site, COUNT(*) AS visitors, CAST(SUM(at_risk) AS BIGINT) AS at_risk_visitors, SUM(share) AS expected_at_risk
FROM visits JOIN expected USING (id_student, code_module, code_presentation)
GROUP BY code_module, code_presentation, id_site
