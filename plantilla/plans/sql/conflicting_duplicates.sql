-- Non-blank employee keys carried by at least two distinct rows.
WITH v AS (
  SELECT email, count(*) AS copies FROM src_empleados WHERE regexp_matches(email, '[^ ]')
  GROUP BY nombre, email, departamento, puesto, sueldo, antiguedad)
SELECT email, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions FROM v GROUP BY email HAVING count(*) >= 2
