-- Per exact e-mail value (NULL one group), the least row in column order:
-- the review with the smallest id.
SELECT _id, email, rendimiento, feedback_ultimo_mes, fecha_ultima_evaluacion FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY _id ASC) AS rn FROM src_evaluaciones)
WHERE rn = 1
