-- Assignments with the key renamed.
SELECT email AS email_rds, proyecto, horas_trabajadas, rol FROM src_proyectos
