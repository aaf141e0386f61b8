-- Columns of the published table, data columns first, then the partition.
SELECT * FROM (VALUES
  (1, 'nombre', 'string', false), (2, 'email', 'string', false), (3, 'puesto', 'string', false),
  (4, 'sueldo', 'int', false), (5, 'antiguedad', 'int', false), (6, 'proyecto', 'string', false),
  (7, 'horas_trabajadas', 'int', false), (8, 'rol', 'string', false), (9, 'rendimiento', 'string', false),
  (10, 'feedback_ultimo_mes', 'string', false), (11, 'fecha_ultima_evaluacion', 'string', false),
  (12, 'nivel_rendimiento', 'string', false), (13, 'categoria_sueldo', 'string', false),
  (14, 'departamento', 'string', true)
) AS t(position, col_name, data_type, is_partition)
