-- Each rating text, the canonical level it spells (name or position 1-4) and its count.
WITH t AS (SELECT rendimiento, count(*) AS n FROM src_evaluaciones GROUP BY rendimiento),
     v AS (SELECT rendimiento, n,
                  lower(regexp_replace(trim(rendimiento, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)), '\s+', ' ', 'g')) AS norm
           FROM t)
SELECT rendimiento,
       CASE WHEN norm IN ('bajo', '1') THEN 'Bajo' WHEN norm IN ('medio', '2') THEN 'Medio'
            WHEN norm IN ('alto', '3') THEN 'Alto' WHEN norm IN ('muy alto', '4') THEN 'Muy Alto' END AS nivel_canonico,
       n
FROM v
