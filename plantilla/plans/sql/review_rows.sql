SELECT _id, email, rendimiento, feedback_ultimo_mes, fecha_ultima_evaluacion FROM src_evaluaciones
