SELECT _id, documento FROM src_documentos WHERE NOT json_valid(documento)
