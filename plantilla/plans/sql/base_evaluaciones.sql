SELECT * FROM evaluaciones
