SELECT nombre, email, departamento, puesto, sueldo, antiguedad FROM src_empleados
