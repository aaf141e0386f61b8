-- Non-blank assignment keys with at least two distinct non-NULL projects.
SELECT email, count(DISTINCT proyecto) AS projects, count(*) AS rows,
       CAST(sum(horas_trabajadas) AS BIGINT) AS total_horas
FROM src_proyectos WHERE regexp_matches(email, '[^ ]')
GROUP BY email HAVING count(DISTINCT proyecto) >= 2
