-- Department values grouped by loose form (outer space/tab/CR/LF removed, A-Z lower-cased).
SELECT translate(trim(departamento, ' ' || chr(9) || chr(13) || chr(10)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm_departamento,
       count(DISTINCT departamento) AS variants, count(*) AS rows
FROM src_empleados WHERE departamento IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT departamento) >= 2
