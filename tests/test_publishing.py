"""Publishing after stopped and repeated runs, and sources with names of their own."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from plantilla import catalog
from plantilla.plans import employee_mart as job
from plantilla.plans.mart_refresh import refresh_employee_mart, surviving_rows
from plantilla.schemas import ASSIGNMENT, EMPLOYEE_TEXT, REVIEW
from plantilla.sources import tables
from plantilla.sources.tables import SourceSpec

CSV = "nombre,email,departamento,puesto,sueldo,antigüedad\nAna,a@x,IT,Dev,30000,2\nLuis,l@x,Ventas,Jefe,50000,3\n"


@pytest.fixture
def config(spark, tmp_path):
    # Made-up staff, assignments and reviews.
    (tmp_path / "staff.csv").write_text(CSV, encoding="utf-8")
    spark.createDataFrame([("a@x", "P", 10, "R"), ("l@x", "Q", 20, "R")], ASSIGNMENT).write.parquet(str(tmp_path / "asg"))
    rows = [("01", "a@x", "Alto", "f", "d"), ("02", "l@x", "Bajo", "f", "d")]
    spark.createDataFrame(rows, REVIEW).write.json(str(tmp_path / "rev"))
    return job.MartConfig(
        employees=SourceSpec("csv", str(tmp_path / "staff.csv"), columns={"antiguedad": "antigüedad"}),
        assignments=SourceSpec("parquet", str(tmp_path / "asg")),
        reviews=SourceSpec("documents", str(tmp_path / "rev")),
        output_path=str(tmp_path / "mart"),
        table=f"plantilla_publishing.t_{tmp_path.name.replace('-', '_')}",
    )


def _published(spark, config) -> list[tuple]:
    return sorted(tuple(r) for r in spark.table(config.table).select("email", "antiguedad", "departamento").collect())


def test_a_run_that_stops_leaves_the_table(spark, config):
    job.run_employee_mart(spark, config)
    before = _published(spark, config)
    assert before == [("a@x", 2, "IT"), ("l@x", 3, "Ventas")]
    only_one = spark.read.option("header", True).csv(config.employees.location).where("email = 'a@x'")
    only_one = only_one.withColumnRenamed("antigüedad", "antiguedad")
    stops = only_one.withColumn("nombre", F.raise_error(F.lit("stopped while writing")))
    with pytest.raises(Exception, match="stopped while writing"):
        job.run_employee_mart(spark, config, employees=stops)
    assert _published(spark, config) == before
    job.run_employee_mart(spark, config, employees=only_one)
    assert _published(spark, config) == [("a@x", 2, "IT")]
    assert [r[0] for r in catalog.partition_values(spark, config.table, "departamento").collect()] == ["IT"]
    assert [x for x in os.listdir(config.output_path) if x[0] not in "._"] == ["departamento=IT"]


def test_a_table_may_name_its_columns_otherwise(spark, config):
    name = "plantilla_publishing.staff"
    catalog.create_database(spark, "plantilla_publishing")
    spark.read.option("header", True).csv(config.employees.location).write.mode("overwrite").saveAsTable(name)
    spec = SourceSpec("table", name, columns={"antiguedad": "antigüedad"})
    job.run_employee_mart(spark, job.replace(config, employees=spec))
    assert _published(spark, config) == [("a@x", 2, "IT"), ("l@x", 3, "Ventas")]


def test_documents_without_a_required_field_are_refused(spark, config, tmp_path):
    # Made-up documents that lack the e-mail.
    text = json.dumps({"_id": "1", "rendimiento": "Alto", "feedback_ultimo_mes": "f", "fecha_ultima_evaluacion": "d"})
    (tmp_path / "bad.json").write_text(text, encoding="utf-8")
    for kind in ("documents", "json"):
        with pytest.raises(ValueError, match="email"):
            job.run_employee_mart(spark, job.replace(config, reviews=SourceSpec(kind, str(tmp_path / "bad.json"))))


def _files(path: str) -> dict[str, set[str]]:
    return {d: set(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("departamento=")}


def test_refreshes_equal_full_runs_and_touch_only_changed_departments(spark, config, tmp_path):
    # Made-up staff of five departments, one without a name and one with an odd one; every round brings some rows.
    draw = random.Random(12)
    departments = ["IT", "A/b='c'", None, "", "Ventas", "RRHH"]
    keys = [f"k{i}@x" for i in range(12)] + [" ", None]

    def employees(n: int) -> list[tuple]:
        return [(draw.choice("abc"), draw.choice(keys), draw.choice(departments), "p", draw.choice(["20000", "50000", "1"]), "3") for _ in range(n)]

    sources = [employees(14), [(k, "P", 10, "R") for k in keys], [(f"{i:03}", k, "Alto", "f", "d") for i, k in enumerate(keys)]]
    schemas = EMPLOYEE_TEXT, ASSIGNMENT, REVIEW

    def frames(rows: list) -> list:
        return [spark.createDataFrame(r, s) for r, s in zip(rows, schemas, strict=True)]

    job.run_employee_mart(spark, config, *frames(sources))
    rounds = [[employees(2), [], []], [[], [], []], [[], [], [("900", "k3@x", "Bajo", "f", "d"), ("000", "k4@x", "Bajo", "f", "d")]]]
    # all of a department's people move: they sort before their earlier rows
    rounds += [[[("A", k, "Nueva", "p", "30000", "1") for k in keys[:9]], [], []], [employees(3), [("k5@x", "A", 900, "R")], []]]
    for arrived in rounds:
        before = _files(config.output_path), {tuple(r) for r in spark.table(config.table).collect()}
        sources = [old + new for old, new in zip(sources, arrived, strict=True)]
        new_keys = spark.createDataFrame([(r[0 if s is ASSIGNMENT else 1],) for rows, s in zip(arrived, schemas, strict=True) for r in rows], "email string")
        refresh_employee_mart(spark, config, tuple(frames(sources)), new_keys)
        want = {tuple(r) for r in job.build_mart(*frames(sources)).withColumn("departamento", F.expr("nullif(departamento, '')")).collect()}
        found = [tuple(r) for r in spark.table(config.table).collect()]
        assert len(found) == len(want) and set(found) == want
        files = _files(config.output_path)
        assert len(files) == len({r[-1] for r in want}) == catalog.partition_values(spark, config.table, "departamento").count()
        changed = {r[-1] for r in want ^ before[1]}
        names = {d: None if "HIVE_DEFAULT" in d else "A/b='c'" if "%2F" in d else d.split("=")[1] for d in {*files, *before[0]}}
        assert {names[d] for d in names if files.get(d) != before[0].get(d)} == changed


def test_a_very_common_address_sends_one_row_to_the_refresh(spark):
    # Made-up reviews: one address has nearly all of them.
    rows = [(f"{i:04}", "hr@x", "Alto", "f", "d") for i in range(500)] + [("0500", "a@x", "Bajo", "f", "d"), ("0501", "b@x", "Bajo", "f", "d")]
    keys = spark.createDataFrame([("hr@x",), ("a@x",)], "email string")
    kept = surviving_rows(spark.createDataFrame(rows, REVIEW), keys, "_id").collect()
    assert sorted(tuple(r)[:2] for r in kept) == [("0499", "hr@x"), ("0500", "a@x")]


def test_the_job_reads_large_files_by_many_tasks(spark, config, tmp_path, monkeypatch):
    """A task that sorts a large piece of a file would spill most of it to disk."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    rows = spark.range(20_000).select(F.concat("id", F.lit("@x")).alias("email"), F.lit("P").alias("proyecto"), F.lit(1).alias("horas_trabajadas"), F.lit("R").alias("rol"))
    rows.coalesce(1).write.option("parquet.block.size", 20_000).mode("append").parquet(config.assignments.location)
    tasks = []

    def replace_partitions(df, path, column):
        tasks.append(spark.read.parquet(config.assignments.location).rdd.getNumPartitions())
        return written(df, path, column)

    written = job.replace_partitions
    monkeypatch.setattr(job, "replace_partitions", replace_partitions)
    monkeypatch.setattr(tables, "SORTED_READ_BYTES", 10_000)
    job.run_employee_mart(spark, config)
    assert tasks[0] > spark.read.parquet(config.assignments.location).rdd.getNumPartitions()
    assert spark.conf.get(setting) == before
    assert _published(spark, config) == [("a@x", 2, "IT"), ("l@x", 3, "Ventas")]
