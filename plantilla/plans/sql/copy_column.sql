-- Reviews with the rating copied as the rating level.
SELECT *, rendimiento AS nivel_rendimiento FROM src_evaluaciones
