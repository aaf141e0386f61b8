-- Published rows without a review loaded from the publication to 90 days after it,
-- as far as the latest load date lets one tell.
WITH cargas AS (
    SELECT DISTINCT
        email,
        CAST(to_timestamp(CAST('0x' || substr(_id, 1, 8) AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS carga
    FROM evaluaciones
)
SELECT p.email, p.fecha_publicacion, p.departamento
FROM (SELECT DISTINCT * FROM publicaciones_empleados) AS p
WHERE p.fecha_publicacion + 90 < (SELECT max(carga) FROM cargas)
  AND NOT EXISTS (
    SELECT 1 FROM cargas AS c
    WHERE c.email = p.email AND c.carga BETWEEN p.fecha_publicacion AND p.fecha_publicacion + 90
)
