-- Each raw source table with its row count.
SELECT 'empresa_db' AS base_datos, 'empleados' AS tabla, count(*) AS filas FROM src_empleados
UNION ALL SELECT 'empresa_db', 'proyectos_empleados', count(*) FROM src_proyectos
UNION ALL SELECT 'empresa_db', 'evaluaciones', count(*) FROM src_evaluaciones
UNION ALL SELECT 'empresa_db', 'empleados_lineas', count(*) FROM src_lineas
UNION ALL SELECT 'empresa_db', 'evaluaciones_json', count(*) FROM src_documentos
