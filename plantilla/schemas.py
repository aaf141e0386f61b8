"""Declared schemas and column names of the three sources and the mart."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "email"

EMPLOYEE_COLUMNS = ["nombre", "email", "departamento", "puesto", "sueldo", "antiguedad"]
ASSIGNMENT_COLUMNS = ["email", "proyecto", "horas_trabajadas", "rol"]
REVIEW_COLUMNS = ["_id", "email", "rendimiento", "feedback_ultimo_mes", "fecha_ultima_evaluacion"]

# Header line of the employee CSV files, as the files spell it (with the
# accented column name for tenure).
EMPLOYEE_CSV_HEADER = "nombre,email,departamento,puesto,sueldo,antigüedad"


def _text(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# The employee file as received: every column is text.
EMPLOYEE_TEXT = _text(EMPLOYEE_COLUMNS)

# The employee side after lenient integer repair.
EMPLOYEE_TYPED = T.StructType(
    [
        T.StructField("nombre", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("departamento", T.StringType()),
        T.StructField("puesto", T.StringType()),
        T.StructField("sueldo", T.IntegerType()),
        T.StructField("antiguedad", T.IntegerType()),
    ]
)

ASSIGNMENT = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("proyecto", T.StringType()),
        T.StructField("horas_trabajadas", T.IntegerType()),
        T.StructField("rol", T.StringType()),
    ]
)

REVIEW = _text(REVIEW_COLUMNS)

# Relational column types of the assignment table.
ASSIGNMENT_SQL_TYPES = (
    "email VARCHAR(255), proyecto VARCHAR(100), horas_trabajadas INT, rol VARCHAR(100)"
)

# Raw lines of employee CSV files and raw review documents.
CSV_LINES = T.StructType(
    [
        T.StructField("archivo", T.StringType(), False),
        T.StructField("linea", T.IntegerType(), False),
        T.StructField("texto", T.StringType(), False),
    ]
)
RAW_DOCUMENTS = T.StructType(
    [
        T.StructField("_id", T.StringType(), False),
        T.StructField("documento", T.StringType(), False),
    ]
)

# Parsed employee records keep their file and line.
EMPLOYEE_RECORDS = T.StructType(CSV_LINES.fields[:2] + EMPLOYEE_TEXT.fields)

PARTITION_COLUMN = "departamento"

# The published table: 13 data columns in table order, then the partition column.
MART_DATA_COLUMNS = [
    "nombre",
    "email",
    "puesto",
    "sueldo",
    "antiguedad",
    "proyecto",
    "horas_trabajadas",
    "rol",
    "rendimiento",
    "feedback_ultimo_mes",
    "fecha_ultima_evaluacion",
    "nivel_rendimiento",
    "categoria_sueldo",
]
_INT_COLUMNS = {"sueldo", "antiguedad", "horas_trabajadas"}
MART = T.StructType(
    [
        T.StructField(n, T.IntegerType() if n in _INT_COLUMNS else T.StringType())
        for n in MART_DATA_COLUMNS + [PARTITION_COLUMN]
    ]
)

# The twelve source columns the joined rows carry, in order.
QUALIFIED_COLUMNS = [
    ("e", "nombre"),
    ("e", "email"),
    ("e", "departamento"),
    ("e", "puesto"),
    ("e", "sueldo"),
    ("e", "antiguedad"),
    ("a", "proyecto"),
    ("a", "horas_trabajadas"),
    ("a", "rol"),
    ("r", "rendimiento"),
    ("r", "feedback_ultimo_mes"),
    ("r", "fecha_ultima_evaluacion"),
]


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, every identifier back-quoted."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
