"""Round trips through the sinks and the catalog, on made-up rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from plantilla import catalog
from plantilla.plans.employee_mart import publish
from plantilla.schemas import MART, REVIEW
from plantilla.sinks.files import append_csv, write_csv, write_json, write_partitioned_parquet
from plantilla.sources.files import read_csv, read_json_lines, read_partitioned_parquet

TRICKY = [
    ("1", "  padded  ", "a,b", 'say "x"', "multi\nline\r\ntext"),
    ("2", "", None, "emoji 🙂 and ñ", " "),
    ("3", None, "", "\ttab", "back\\slash\\"),
]


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="plantilla-test-")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(TRICKY, REVIEW)
    path = os.path.join(_tmp(), "csv")
    write_csv(df, path)
    assert _rows(read_csv(spark, path, REVIEW)) == _rows(df)


def test_csv_append_keeps_first_records(spark):
    df = spark.createDataFrame(TRICKY, REVIEW)
    path = os.path.join(_tmp(), "csv")
    write_csv(df, path)
    append_csv(df.limit(1), path)
    append_csv(df.where("_id = '3'"), path)
    back = _rows(read_csv(spark, path, REVIEW))
    assert len(back) == 5 and back.count(tuple(TRICKY[0])) == 2


def test_json_round_trip_unescaped(spark):
    df = spark.createDataFrame(TRICKY, REVIEW)
    path = os.path.join(_tmp(), "json")
    write_json(df, path)
    assert _rows(read_json_lines(spark, path, REVIEW)) == _rows(df)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert "🙂" in text and "ñ" in text and "\\u" not in text


def test_partitioned_overwrite_removes_old_partitions(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("d", T.StringType())])
    path = os.path.join(_tmp(), "parts")
    write_partitioned_parquet(spark.createDataFrame([("a", "Old"), ("b", "Keep")], schema), path, ["d"])
    new = spark.createDataFrame([("c", "Keep"), ("d", "007"), ("e", ""), ("f", None), ("g", "a b/é")], schema)
    write_partitioned_parquet(new, path, ["d"])
    back = _rows(read_partitioned_parquet(spark, path, schema))
    assert back == sorted([("c", "Keep"), ("d", "007"), ("e", None), ("f", None), ("g", "a b/é")], key=str)
    assert not any("Old" in p for p in os.listdir(path))


def test_empty_write_reads_back_with_schema(spark):
    path = os.path.join(_tmp(), "empty")
    write_partitioned_parquet(spark.createDataFrame([], MART), path, ["departamento"])
    back = read_partitioned_parquet(spark, path, MART)
    assert back.count() == 0 and back.schema == MART


def test_publish_syncs_partitions(spark):
    path = os.path.join(_tmp(), "mart")
    rows = [tuple([f"n{i}", f"e{i}", "p", 1, 1, "x", 1, "r", "Alto", "f", "d", "Alto", "Bajo", d]) for i, d in enumerate(["IT", "Ventas", "I+D", None])]
    write_partitioned_parquet(spark.createDataFrame(rows, MART), path, ["departamento"])
    table = "plantilla_test_db.mart_sync"
    publish(spark, table, path)
    publish(spark, table, path)
    parts = sorted(r.departamento or "" for r in catalog.partition_values(spark, table, "departamento").collect())
    assert parts == ["", "I+D", "IT", "Ventas"]
    write_partitioned_parquet(spark.createDataFrame(rows[:1], MART), path, ["departamento"])
    publish(spark, table, path)
    assert [r.departamento for r in catalog.partition_values(spark, table, "departamento").collect()] == ["IT"]
    assert spark.table(table).count() == 1
    cols = catalog.table_columns(spark, table).collect()
    assert [c.col_name for c in cols] == MART.fieldNames() and cols[-1].is_partition
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    assert props["has_encrypted_data"] == "false"


def test_partition_filter_prunes_folders(spark):
    path = os.path.join(_tmp(), "mart")
    rows = [tuple([f"n{i}", f"e{i}", "p", 1, 1, "x", 1, "r", "Alto", "f", "d", "Alto", "Bajo", d]) for i, d in enumerate(["IT", "Ventas"])]
    write_partitioned_parquet(spark.createDataFrame(rows, MART), path, ["departamento"])
    table = "plantilla_test_db.mart_prune"
    publish(spark, table, path)
    df = spark.table(table).where("departamento = 'IT'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(departamento" in plan and "(departamento" in plan
    assert df.count() == 1


def test_publish_over_folder_with_quote_in_name(spark):
    path = os.path.join(_tmp(), "o'brien mart")
    rows = [tuple([f"n{i}", f"e{i}", "p", 1, 1, "x", 1, "r", "Alto", "f", "d", "Alto", "Bajo", "IT"]) for i in range(3)]
    write_partitioned_parquet(spark.createDataFrame(rows, MART), path, ["departamento"])
    table = "plantilla_test_db.mart_quote"
    assert publish(spark, table, path).count() == 3


def test_document_source_unwraps_object_ids(spark):
    from plantilla.sources.tables import SourceSpec, read_source

    path = os.path.join(_tmp(), "docs.json")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up review documents, one with an exported object id. No feedback was given, and one date is missing.
        f.write('{"_id": {"$oid": "65e2145d000022000000005a"}, "email": "a@x", "rendimiento": 3, "feedback_ultimo_mes": null}\n')
        f.write('{"_id": "65e2145d000022000000005b", "email": "b@x", "rendimiento": "Alto", "fecha_ultima_evaluacion": "2025-01-31"}\n')
    df = read_source(spark, SourceSpec("documents", path, {"format": "json"}), REVIEW, "reviews")
    got = {r.email: (r._id, r.rendimiento) for r in df.collect()}
    assert got == {"a@x": ("65e2145d000022000000005a", "3"), "b@x": ("65e2145d000022000000005b", "Alto")}
    assert {r.feedback_ultimo_mes for r in df.collect()} == {None}


def test_csv_source_kind_reads_back_what_was_written(spark):
    from plantilla.schemas import EMPLOYEE_TEXT
    from plantilla.sources.tables import SourceSpec, read_source

    # Made-up employee rows with padding, empty text and NULL.
    rows = [(" Ana ", "a@x", "IT", "", "30000", None), ("Luis, hijo", "b@x", None, "Dev", " 1 ", "2")]
    path = os.path.join(_tmp(), "emp")
    write_csv(spark.createDataFrame(rows, EMPLOYEE_TEXT), path)
    back = read_source(spark, SourceSpec("csv", path), EMPLOYEE_TEXT, "employees")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_csv_files_hold_a_limited_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("plantilla.sinks.files.CSV_FILE_ROWS", 10)
    write_csv(spark.range(95).selectExpr("CAST(id AS string) AS a").coalesce(1), str(tmp_path / "rows"))
    assert len(list((tmp_path / "rows").glob("part-*.csv"))) == 10
    back = read_csv(spark, str(tmp_path / "rows"), T.StructType([T.StructField("a", T.StringType())]))
    assert sorted(int(r.a) for r in back.collect()) == list(range(95))
