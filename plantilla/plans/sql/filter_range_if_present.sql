-- Assignments with 0 <= hours <= 250.
SELECT * FROM src_proyectos WHERE horas_trabajadas BETWEEN 0 AND 250
