-- Non-blank keys missing from at least one source.
WITH e AS (SELECT DISTINCT email FROM src_empleados WHERE regexp_matches(email, '[^ ]')),
     a AS (SELECT DISTINCT email FROM src_proyectos WHERE regexp_matches(email, '[^ ]')),
     r AS (SELECT DISTINCT email FROM src_evaluaciones WHERE regexp_matches(email, '[^ ]')),
     k AS (SELECT email FROM e UNION SELECT email FROM a UNION SELECT email FROM r)
SELECT k.email,
       k.email IN (SELECT email FROM e) AS in_empleados,
       k.email IN (SELECT email FROM a) AS in_proyectos,
       k.email IN (SELECT email FROM r) AS in_evaluaciones
FROM k
WHERE NOT (k.email IN (SELECT email FROM e) AND k.email IN (SELECT email FROM a) AND k.email IN (SELECT email FROM r))
