-- Registered, leaving and retained students per presentation and day of leaving.
WITH enrolments AS (
    SELECT DISTINCT id_student, code_module, code_presentation, date_registration, date_unregistration FROM student_registration
),
days AS (
    SELECT code_module, code_presentation, date_unregistration AS date, COUNT(*) AS leaving
    FROM enrolments
    WHERE date_unregistration >= 0 AND (date_registration IS NULL OR date_registration <= date_unregistration)
    GROUP BY ALL
),
counted AS (
    SELECT d.code_module, d.code_presentation, d.date, COUNT(*) AS registered, ANY_VALUE(d.leaving) AS leaving
    FROM days d
    JOIN enrolments e ON e.code_module = d.code_module AND e.code_presentation = d.code_presentation
        AND (e.date_registration IS NULL OR e.date_registration <= d.date)
        AND (e.date_unregistration IS NULL OR e.date_unregistration >= d.date)
    GROUP BY d.code_module, d.code_presentation, d.date
)
SELECT code_module, code_presentation, date, registered, leaving,
       (SELECT PRODUCT(1 - b.leaving / b.registered) FROM counted b
        WHERE b.code_module = a.code_module AND b.code_presentation = a.code_presentation AND b.date <= a.date) AS retained
FROM counted a
