"""Joins and quality reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from plantilla.plans import quality, steps
from plantilla.schemas import ASSIGNMENT, EMPLOYEE_TEXT, REVIEW

EMPLOYEES = [
    ("Ana", "a@x", "IT", "Dev", "30000", "2"),
    ("Luis", "l@x", "IT", "Dev", " 40000", "3"),
    ("Eva", "v@x", "Ventas", "Jefe", "N/D", "3"),
    ("Eva", "v@x", " ventas", "Jefe", "N/D", "3"),
    ("Eva", "v@x", " ventas", "Jefe", "N/D", "3"),
    ("Sin", "  ", "RRHH", "Auxiliar", "200000", "31"),
]
ASSIGNMENTS = [("a@x", "P", 10, "R"), ("a@x", "Q", 20, "R"), ("a@x", "Q", 20, "R"), ("n@x", "P", None, "R"), ("z@x", "P", 300, "R")]
REVIEWS = [
    ("01", "a@x", "Alto", "f", "2025-01-01"),
    ("02", "a@x", " muy  ALTO", "f", "2025-02-30"),
    ("03", "l@x", "4", None, "01-02-2025"),
    ("04", None, None, None, None),
]


def _write(spark, folder, employees, assignments, reviews, files: int = 1) -> str:
    for name, rows, schema in [
        ("empleados", employees, EMPLOYEE_TEXT),
        ("proyectos_empleados", assignments, ASSIGNMENT),
        ("evaluaciones", reviews, REVIEW),
    ]:
        spark.createDataFrame(rows, schema).repartition(files).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> str:
    return _write(spark, tmp_path_factory.mktemp("worked"), EMPLOYEES, ASSIGNMENTS, REVIEWS)


REPORTS = {
    quality.unmatched_keys: {
        ("l@x", True, False, True),
        ("v@x", True, False, False),
        ("n@x", False, True, False),
        ("z@x", False, True, False),
    },
    quality.conflicting_duplicates: {("v@x", 3, 2)},
    quality.multi_project_employees: {("a@x", 2, 3, 50)},
    quality.validation_report: {
        ("empleados", "blank_key", 1),
        ("empleados", "sueldo_unreadable", 3),
        ("empleados", "sueldo_out_of_range", 1),
        ("empleados", "antiguedad_unreadable", 0),
        ("empleados", "antiguedad_out_of_range", 1),
        ("empleados", "duplicate_key", 2),
        ("proyectos_empleados", "blank_key", 0),
        ("proyectos_empleados", "horas_null", 1),
        ("proyectos_empleados", "horas_out_of_range", 1),
        ("proyectos_empleados", "duplicate_key", 2),
        ("evaluaciones", "blank_key", 1),
        ("evaluaciones", "duplicate_key", 1),
    },
    quality.salary_text_repairs: {(" 40000", 40000, 1), ("N/D", None, 3)},
    quality.review_date_formats: {("iso", 1), ("iso_imposible", 1), ("dia_primero", 1), ("nulo", 1)},
    quality.rating_spellings: {("Alto", "Alto", 1), (" muy  ALTO", "Muy Alto", 1), ("4", "Muy Alto", 1), (None, None, 1)},
    quality.department_spelling_variants: {("ventas", 2, 3)},
    quality.review_coverage_by_department: {("IT", 2, 1, 0)},
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_report(spark, sources, report):
    found = [tuple(r) for r in report(spark, sources).collect()]
    assert set(found) == REPORTS[report] and len(found) == len(REPORTS[report])


def test_hours_lost_count_one_row_of_each_employee(spark, sources):
    found = sorted(tuple(r) for r in quality.hours_lost_by_collapse(spark, sources).collect())
    assert found in ([("P", 10, 10), ("Q", 40, 0)], [("P", 10, 0), ("Q", 40, 20)])


def test_joins_pair_every_row_of_a_key(spark, sources):
    pairs = steps.join_inner(spark, sources).select("email", "sueldo", "proyecto", "horas_trabajadas")
    assert sorted(tuple(r) for r in pairs.collect()) == [("a@x", 30000, "P", 10), ("a@x", 30000, "Q", 20), ("a@x", 30000, "Q", 20)]
    triples = steps.join_three_sources(spark, sources).select("email", "proyecto", "_id")
    assert sorted(tuple(r) for r in triples.collect()) == sorted(("a@x", p, i) for p in "PQQ" for i in ("01", "02"))
    assert steps.project_qualified(spark, sources).count() == 6


def test_a_frequent_key_is_joined_by_several_tasks(spark, tmp_path):
    # texts that don't compress, so that the key's rows are many bytes too
    draw = random.Random(1)
    assignments = [("a@x", draw.randbytes(100).hex(), 10, "R") for _ in range(400)]
    reviews = [(f"{i:02}", "a@x", "Alto", draw.randbytes(100).hex(), "d") for i in range(10)]
    folder = _write(spark, tmp_path, EMPLOYEES[:2], assignments, reviews, files=4)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = steps.join_three_sources(spark, folder).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == len({(r.proyecto, r._id) for r in rows}) == 400 * 10
    assert len({r.task for r in rows}) > 1
