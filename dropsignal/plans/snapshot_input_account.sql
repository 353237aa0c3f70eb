-- What became of every input row of the snapshot features, as of course day 90.
WITH info AS (
  SELECT id_student, code_module, code_presentation,
         CASE WHEN final_result IS NULL OR final_result NOT IN ('Withdrawn', 'Fail', 'Pass', 'Distinction') THEN 'no_label'
              WHEN studied_credits IS NULL THEN 'no_credits' ELSE 'used' END AS outcome
  FROM student_info
),
used AS (SELECT DISTINCT id_student, code_module, code_presentation FROM info WHERE outcome = 'used'),
clicks AS (
  SELECT CASE WHEN v.date IS NULL THEN 'no_day' WHEN v.date >= 90 THEN 'too_late'
              WHEN u.id_student IS NULL THEN 'no_enrolment' ELSE 'used' END AS outcome
  FROM student_vle v LEFT JOIN used u USING (id_student, code_module, code_presentation)
),
deadlines AS (
  SELECT id_assessment, code_module, code_presentation,
         CASE WHEN regexp_full_match(trim(date), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(date) AS DOUBLE) END AS deadline
  FROM assessments
),
submissions AS (
  SELECT CASE WHEN d.id_assessment IS NULL THEN 'unknown_assessment' WHEN d.deadline IS NULL THEN 'no_deadline'
              WHEN s.date_submitted IS NULL THEN 'no_day' WHEN d.deadline >= 90 OR s.date_submitted >= 90 THEN 'too_late'
              WHEN u.id_student IS NULL THEN 'no_enrolment' ELSE 'used' END AS outcome
  FROM student_assessment s LEFT JOIN deadlines d ON s.id_assessment = d.id_assessment
  LEFT JOIN used u ON s.id_student = u.id_student AND d.code_module = u.code_module AND d.code_presentation = u.code_presentation
)
SELECT 'student_info' AS table_name, outcome, count(*) AS "rows" FROM info GROUP BY outcome
UNION ALL SELECT 'student_vle', outcome, count(*) FROM clicks GROUP BY outcome
UNION ALL SELECT 'student_assessment', outcome, count(*) FROM submissions GROUP BY outcome
