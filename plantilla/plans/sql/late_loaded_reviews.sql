-- Reviews loaded 30+ days after their ISO review date, per UTC load month.
WITH d AS (
  SELECT DATE '1970-01-01' + CAST(floor(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) / 86400) AS INTEGER) AS carga,
         CASE WHEN regexp_full_match(fecha_ultima_evaluacion, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(fecha_ultima_evaluacion AS DATE) END AS fecha
  FROM src_evaluaciones)
SELECT strftime(carga, '%Y-%m') AS mes_carga, count(*) AS n, max(carga - fecha) AS max_dias
FROM d WHERE carga - fecha >= 30 GROUP BY 1
