-- Headcount and payroll of each department from one publication to the next.
WITH filas AS (
    SELECT DISTINCT fecha_publicacion AS fecha, email, departamento, coalesce(sueldo, 0) AS sueldo
    FROM publicaciones_empleados
),
fechas AS (
    SELECT fecha, lag(fecha) OVER (ORDER BY fecha) AS anterior FROM (SELECT DISTINCT fecha FROM filas)
),
despues AS (SELECT f.*, d.anterior FROM filas AS f JOIN fechas AS d USING (fecha) WHERE d.anterior IS NOT NULL),
antes AS (SELECT d.fecha, f.email, f.departamento, f.sueldo FROM filas AS f JOIN fechas AS d ON f.fecha = d.anterior),
personas AS (
    SELECT
        coalesce(n.fecha, o.fecha) AS fecha, o.email IS NOT NULL AS antes, n.email IS NOT NULL AS despues,
        o.departamento AS dep_antes, n.departamento AS dep_despues, o.sueldo AS pago_antes, n.sueldo AS pago_despues,
        o.departamento IS NOT DISTINCT FROM n.departamento AS mismo
    FROM antes AS o FULL JOIN despues AS n ON o.fecha = n.fecha AND o.email = n.email
),
lineas AS (
    SELECT fecha, dep_antes AS departamento, 1 AS a, 0 AS d, NOT despues AS baja, FALSE AS alta,
        despues AND NOT mismo AS sale, FALSE AS entra, pago_antes AS pago, 0 AS subida
    FROM personas WHERE antes
    UNION ALL
    SELECT fecha, dep_despues, 0, 1, FALSE, NOT antes, FALSE, antes AND NOT mismo, pago_despues,
        CASE WHEN antes AND mismo THEN pago_despues - pago_antes ELSE 0 END
    FROM personas WHERE despues
)
SELECT
    fecha AS fecha_publicacion,
    departamento,
    CAST(sum(a) AS BIGINT) AS staff_before,
    count(*) FILTER (WHERE alta) AS joiners,
    count(*) FILTER (WHERE baja) AS leavers,
    count(*) FILTER (WHERE entra) AS moved_in,
    count(*) FILTER (WHERE sale) AS moved_out,
    CAST(sum(d) AS BIGINT) AS staff_after,
    CAST(sum(pago * a) AS BIGINT) AS pay_before,
    CAST(coalesce(sum(pago) FILTER (WHERE alta), 0) AS BIGINT) AS pay_joiners,
    CAST(coalesce(sum(pago) FILTER (WHERE baja), 0) AS BIGINT) AS pay_leavers,
    CAST(coalesce(sum(pago) FILTER (WHERE entra), 0) AS BIGINT) AS pay_moved_in,
    CAST(coalesce(sum(pago) FILTER (WHERE sale), 0) AS BIGINT) AS pay_moved_out,
    CAST(sum(subida) AS BIGINT) AS pay_raises,
    CAST(sum(pago * d) AS BIGINT) AS pay_after
FROM lineas
GROUP BY fecha, departamento
