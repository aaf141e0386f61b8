-- Review dates per text format, first matching rule wins.
SELECT CASE
         WHEN f IS NULL THEN 'nulo'
         WHEN NOT regexp_matches(f, '[^ ]') THEN 'vacio'
         WHEN regexp_matches(f, '^\s|\s$') THEN 'con_espacios'
         WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f AS DATE) IS NOT NULL THEN 'iso'
         WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso_imposible'
         WHEN regexp_full_match(f, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN 'barras'
         WHEN regexp_full_match(f, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN 'dia_primero'
         WHEN regexp_matches(f, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}') THEN 'con_hora'
         ELSE 'otro' END AS formato,
       count(*) AS n
FROM (SELECT fecha_ultima_evaluacion AS f FROM src_evaluaciones)
GROUP BY 1
