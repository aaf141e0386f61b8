SELECT * FROM empleados
