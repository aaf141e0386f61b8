"""Each step of the employee job, run on its own over a source folder.

These expose the job's operators one at a time (deduplication, key tests,
casts, ranges, joins, derived columns) so each can be inspected and checked
against the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.operators.clean import (
    cast_if_present as _cast_if_present,
    dedup_by_key,
    distinct_rows as _distinct_rows,
    filter_blank_keys as _filter_blank_keys,
    filter_positive as _filter_positive,
    filter_range_if_present as _filter_range_if_present,
    filter_ranges as _filter_ranges,
)
from plantilla.operators.combine import join_blocks, join_inner as _join_inner, key_counts, rename_columns as _rename_columns
from plantilla.operators.derive import band_column as _band_column, copy_column as _copy_column
from plantilla.plans import employee_mart as job
from plantilla.schemas import ASSIGNMENT, EMPLOYEE_TEXT, QUALIFIED_COLUMNS, REVIEW
from plantilla.sources.tables import read_table

SALARY = (15000, 120000)
TENURE = (0, 30)
HOURS = (0, 250)


def employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee file with its six text columns."""
    return read_table(spark, source_dir, "empleados", EMPLOYEE_TEXT)


def assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The assignment table with its four typed columns."""
    return read_table(spark, source_dir, "proyectos_empleados", ASSIGNMENT)


def reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review collection with its five text columns."""
    return read_table(spark, source_dir, "evaluaciones", REVIEW)


def clean_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees after deduplication, key test, lenient casts and ranges."""
    return job.clean_employees(employees(spark, source_dir), SALARY, TENURE)


def clean_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignments after deduplication, key test and the hours range."""
    return job.clean_assignments(assignments(spark, source_dir), HOURS)


def clean_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews after deduplication (latest loaded) and the key test."""
    return job.clean_reviews(reviews(spark, source_dir))


def dedup_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """One review per exact e-mail value (NULL one group); any survivor is valid."""
    return dedup_by_key(reviews(spark, source_dir), "email")


def latest_review_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per exact e-mail value, the review with the greatest (latest loaded) id."""
    return dedup_by_key(reviews(spark, source_dir), "email", order="_id", latest=True)


def distinct_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignment rows with exact repeats removed."""
    return _distinct_rows(assignments(spark, source_dir))


def filter_blank_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews whose e-mail is not NULL, empty or only spaces."""
    return _filter_blank_keys(reviews(spark, source_dir), "email")


def cast_if_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with salary and tenure read leniently as integers."""
    return _cast_if_present(employees(spark, source_dir), ("sueldo", "antiguedad"))


def filter_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees whose salary and tenure lie within the inclusive bounds."""
    typed = _cast_if_present(employees(spark, source_dir), ("sueldo", "antiguedad"))
    return _filter_ranges(typed, {"sueldo": SALARY, "antiguedad": TENURE})


def filter_range_if_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignments with hours from 0 to 250."""
    return _filter_range_if_present(assignments(spark, source_dir), "horas_trabajadas", *HOURS)


def filter_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with a salary above zero."""
    typed = _cast_if_present(employees(spark, source_dir), ("sueldo", "antiguedad"))
    return _filter_positive(typed, "sueldo")


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignments with the key renamed so it cannot clash in a join."""
    return _rename_columns(assignments(spark, source_dir), {"email": "email_rds"})


def copy_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with the rating level added as a copy of the rating."""
    return _copy_column(reviews(spark, source_dir), "rendimiento", "nivel_rendimiento")


def band_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee row's salary band."""
    typed = _cast_if_present(employees(spark, source_dir), ("sueldo",))
    return _band_column(typed.select("email", "sueldo"), "sueldo", "categoria_sueldo")


def _valid_employee_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    typed = _cast_if_present(_filter_blank_keys(employees(spark, source_dir)), ("sueldo", "antiguedad"))
    return _filter_positive(_filter_ranges(typed, {"sueldo": SALARY, "antiguedad": TENURE}))


def _valid_assignment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = _filter_range_if_present(_filter_blank_keys(assignments(spark, source_dir)), "horas_trabajadas", *HOURS)
    return _rename_columns(rows, {"email": "email_rds"})


def join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid employee rows joined to valid assignment rows (no deduplication)."""
    left = _valid_employee_rows(spark, source_dir)
    right = _valid_assignment_rows(spark, source_dir)
    return _join_inner(left, right, "email", "email_rds").select(*left.columns, *right.columns)


def join_three_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """join_inner rows joined to non-blank review rows: keys in all three sources."""
    pairs = join_inner(spark, source_dir)
    rev = _rename_columns(_filter_blank_keys(reviews(spark, source_dir)), {"email": "email_mongo"})
    rev = rev.select("email_mongo", "_id", "rendimiento", "feedback_ultimo_mes", "fecha_ultima_evaluacion")
    # the number of pairs of an e-mail follows from its rows, without making the pairs
    own = key_counts(_valid_employee_rows(spark, source_dir), "email")
    others = key_counts(_valid_assignment_rows(spark, source_dir), "email_rds").withColumnRenamed("n", "m")
    n_pairs = own.join(others, "key").select("key", (F.col("n") * F.col("m")).alias("n"))
    return join_blocks(pairs, rev, "email", "email_mongo", n_pairs, key_counts(rev, "email_mongo")).select(*pairs.columns, *rev.columns)


def project_qualified(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve source columns of the three-way joined rows, in order."""
    return join_three_sources(spark, source_dir).select(*[F.col(c) for _, c in QUALIFIED_COLUMNS])


def limit_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any ten assignment rows, as a load check."""
    return assignments(spark, source_dir).limit(10)
