-- Loose forms (outer space/tab/CR/LF removed, A-Z lower-cased) with several raw spellings.
WITH k AS (
  SELECT email FROM src_empleados WHERE regexp_matches(email, '[^ ]')
  UNION ALL SELECT email FROM src_proyectos WHERE regexp_matches(email, '[^ ]')
  UNION ALL SELECT email FROM src_evaluaciones WHERE regexp_matches(email, '[^ ]'))
SELECT translate(trim(email, ' ' || chr(9) || chr(13) || chr(10)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm_email,
       count(DISTINCT email) AS variants, count(*) AS rows
FROM k GROUP BY 1 HAVING count(DISTINCT email) >= 2
