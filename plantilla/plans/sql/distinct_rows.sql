-- Distinct assignment rows; NULL equals NULL.
SELECT DISTINCT email, proyecto, horas_trabajadas, rol FROM src_proyectos
