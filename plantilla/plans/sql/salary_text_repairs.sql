-- Salary texts whose lenient integer reading differs from the text, or is NULL.
WITH t AS (SELECT sueldo, count(*) AS n FROM src_empleados GROUP BY sueldo),
     v AS (SELECT sueldo, n, CASE WHEN regexp_full_match(trim(sueldo, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)')
         THEN CASE WHEN replace(replace(split_part(trim(sueldo, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '.', 1), '+', ''), '-', '') = '' THEN 0
                   ELSE TRY_CAST(split_part(trim(sueldo, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '.', 1) AS INTEGER) END END AS entero FROM t)
SELECT sueldo AS sueldo_texto, entero AS sueldo_entero, n FROM v
WHERE entero IS NULL OR CAST(entero AS VARCHAR) <> sueldo
