-- Valid review documents with their top-level fields as text.
SELECT _id,
       json_extract_string(documento, '$.email') AS email,
       json_extract_string(documento, '$.rendimiento') AS rendimiento,
       json_extract_string(documento, '$.feedback_ultimo_mes') AS feedback_ultimo_mes,
       json_extract_string(documento, '$.fecha_ultima_evaluacion') AS fecha_ultima_evaluacion
FROM src_documentos WHERE json_valid(documento)
