-- The employee file plus a conflicting duplicate of the least non-blank key
-- and an incomplete row under an unmatched key.
WITH k AS (SELECT min(email) AS email FROM src_empleados WHERE regexp_matches(email, '[^ ]'))
SELECT nombre, email, departamento, puesto, sueldo, antiguedad FROM src_empleados
UNION ALL SELECT 'Segunda Alta', email, 'Operaciones', 'Inspectora de Calidad', '48250', '11' FROM k
UNION ALL SELECT NULL, 'sin.datos+' || email, 'Finanzas', NULL, 'N/D', '-1' FROM k
