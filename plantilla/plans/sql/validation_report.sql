-- Raw rows breaking each rule, per source, and duplicate keys (rows minus distinct keys, NULL one key).
WITH e AS (SELECT email, CASE WHEN regexp_full_match(trim(sueldo, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)')
         THEN CASE WHEN replace(replace(split_part(trim(sueldo, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '.', 1), '+', ''), '-', '') = '' THEN 0
                   ELSE TRY_CAST(split_part(trim(sueldo, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '.', 1) AS INTEGER) END END AS s, CASE WHEN regexp_full_match(trim(antiguedad, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)')
         THEN CASE WHEN replace(replace(split_part(trim(antiguedad, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '.', 1), '+', ''), '-', '') = '' THEN 0
                   ELSE TRY_CAST(split_part(trim(antiguedad, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '.', 1) AS INTEGER) END END AS t FROM src_empleados)
SELECT 'empleados' AS source, 'blank_key' AS rule, count(*) FILTER (WHERE email IS NULL OR NOT regexp_matches(email, '[^ ]')) AS failing FROM e
UNION ALL SELECT 'empleados', 'sueldo_unreadable', count(*) FILTER (WHERE s IS NULL) FROM e
UNION ALL SELECT 'empleados', 'sueldo_out_of_range', count(*) FILTER (WHERE s IS NOT NULL AND s NOT BETWEEN 15000 AND 120000) FROM e
UNION ALL SELECT 'empleados', 'antiguedad_unreadable', count(*) FILTER (WHERE t IS NULL) FROM e
UNION ALL SELECT 'empleados', 'antiguedad_out_of_range', count(*) FILTER (WHERE t IS NOT NULL AND t NOT BETWEEN 0 AND 30) FROM e
UNION ALL SELECT 'empleados', 'duplicate_key', count(*) - count(DISTINCT email) - max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) FROM src_empleados
UNION ALL SELECT 'proyectos_empleados', 'blank_key', count(*) FILTER (WHERE email IS NULL OR NOT regexp_matches(email, '[^ ]')) FROM src_proyectos
UNION ALL SELECT 'proyectos_empleados', 'horas_null', count(*) FILTER (WHERE horas_trabajadas IS NULL) FROM src_proyectos
UNION ALL SELECT 'proyectos_empleados', 'horas_out_of_range', count(*) FILTER (WHERE horas_trabajadas NOT BETWEEN 0 AND 250) FROM src_proyectos
UNION ALL SELECT 'proyectos_empleados', 'duplicate_key', count(*) - count(DISTINCT email) - max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) FROM src_proyectos
UNION ALL SELECT 'evaluaciones', 'blank_key', count(*) FILTER (WHERE email IS NULL OR NOT regexp_matches(email, '[^ ]')) FROM src_evaluaciones
UNION ALL SELECT 'evaluaciones', 'duplicate_key', count(*) - count(DISTINCT email) - max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) FROM src_evaluaciones
