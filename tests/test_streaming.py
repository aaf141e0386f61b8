"""Streaming jobs on made-up arriving files: exactly once, across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from plantilla.schemas import CSV_LINES, REVIEW
from plantilla.sources.csv_lines import parse_employee_lines
from plantilla.streaming import file_ingest, review_upsert


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="plantilla-stream-")


def test_ingest_resumes_without_loss_or_repeats(spark):
    root = _tmp()
    landing = os.path.join(root, "landing")
    targets = file_ingest.IngestTargets(f"{root}/rec", f"{root}/bad", f"{root}/chk")
    # Made-up employee files: a header, good lines and a malformed line.
    files = [
        [(f"alta/{n}.csv", 1, "nombre,email,departamento,puesto,sueldo,antigüedad\r")]
        + [(f"alta/{n}.csv", i, f"N{n}{i},e{n}{i}@x,IT,Dev,30000,{i}\r") for i in range(2, 6)]
        + [(f"alta/{n}.csv", 6, "bad,line\r")]
        for n in range(6)
    ]
    for i, f in enumerate(files):
        spark.createDataFrame(f, CSV_LINES).coalesce(1).write.parquet(f"{landing}/drop-{i}")
        if i in (2, 5):
            stream = file_ingest.read_arriving_lines(spark, f"{landing}/drop-*", files_per_batch=1)
            file_ingest.run_until_caught_up(stream, targets)
            file_ingest.run_until_caught_up(file_ingest.read_arriving_lines(spark, f"{landing}/drop-*"), targets)
    got = sorted(tuple(r) for r in file_ingest.read_ingested(spark, targets).collect())
    want = sorted(tuple(r) for r in parse_employee_lines(spark.createDataFrame([x for f in files for x in f], CSV_LINES)).collect())
    assert got == want and len(got) == 24
    assert spark.read.parquet(targets.quarantine).count() == 6


def test_upsert_keeps_latest_regardless_of_order(spark):
    root = _tmp()
    table = review_upsert.KeyedTable(f"{root}/t", f"{root}/chk", merge_every=2)
    # Made-up reviews arriving out of load order, with blank and padded keys.
    batches = [
        [("0003", "a@x", "Alto", "f", "d"), ("0001", "b@x", "Bajo", "f", "d"), ("0009", " ", "x", "f", "d")],
        [("0002", "a@x", "Bajo", "f", "d"), ("0005", "b@x", "Medio", "f", "d"), ("0004", "a@x ", "Alto", "f", "d")],
        [("0001", "a@x", "Medio", "f", "d"), ("0008", None, "x", "f", "d"), ("0006", "c@x", None, None, None)],
    ]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, REVIEW).coalesce(1).write.parquet(f"{root}/landing/drop-{i}")
        q = review_upsert.start_upsert(review_upsert.read_reviews_stream(spark, f"{root}/landing/drop-*"), table)
        q.awaitTermination()
    got = {r.email: r._id for r in review_upsert.read_keyed_table(spark, table).collect()}
    assert got == {"a@x": "0003", "b@x": "0005", "a@x ": "0004", "c@x": "0006"}


def test_ingest_reads_csv_text_files(spark):
    from plantilla.streaming.file_ingest import read_arriving_csv_files

    root = _tmp()
    landing = os.path.join(root, "entrada 100%+")
    targets = file_ingest.IngestTargets(f"{root}/rec", f"{root}/bad", f"{root}/chk")
    # Made-up employee CSV files: BOM and CRLF, LF without a final newline, odd names.
    files = {
        "altas/2024-02/lote 1+a.csv": "﻿nombre,email,departamento,puesto,sueldo,antigüedad\r\nAna,a@x,IT,Dev,30000,2\r\n\r\nbad,row\r\n",
        "altas/2024-03/lote_2.csv": 'Luis,l@x,RRHH,"Técnico, RRHH",31000,3\nEva,e@x,IT,Dev,,1',
    }
    expected_lines = []
    for i, (name, text) in enumerate(files.items()):
        path = os.path.join(landing, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
        parts = text.split("\n")
        if parts[-1] == "":
            parts = parts[:-1]
        expected_lines += [(name, n + 1, t) for n, t in enumerate(parts)]
        file_ingest.run_until_caught_up(read_arriving_csv_files(spark, landing), targets)
    got = sorted(tuple(r) for r in file_ingest.read_ingested(spark, targets).collect())
    want = sorted(tuple(r) for r in parse_employee_lines(spark.createDataFrame(expected_lines, CSV_LINES)).collect())
    assert got == want and len(got) == 3
    assert {r[0] for r in got} == set(files)
    assert [r.n_fields for r in spark.read.parquet(targets.quarantine).collect()] == [2]


def test_upsert_survives_a_stop_between_write_and_merge(spark, monkeypatch):
    root = _tmp()
    table = review_upsert.KeyedTable(f"{root}/t", f"{root}/chk", merge_every=2)

    def arrive(n: int, rows: list[tuple]) -> None:
        # Made-up reviews.
        spark.createDataFrame(rows, REVIEW).coalesce(1).write.parquet(f"{root}/landing/drop-{n}")

    def run() -> None:
        review_upsert.start_upsert(review_upsert.read_reviews_stream(spark, f"{root}/landing/drop-*"), table).awaitTermination()

    def current() -> dict[str, str]:
        return {r.email: r._id for r in review_upsert.read_keyed_table(spark, table).collect()}

    arrive(0, [("0003", "a@x", "Alto", "f", "d"), ("0001", "b@x", "Bajo", "f", "d")])
    run()
    arrive(1, [("0004", "b@x", "Medio", "f", "d")])
    with monkeypatch.context() as broken:
        broken.setattr(review_upsert, "_merged", lambda *_: 1 / 0)
        with pytest.raises(StreamingQueryException):
            run()
    assert current() == {"a@x": "0003", "b@x": "0004"}
    run()
    assert current() == {"a@x": "0003", "b@x": "0004"}
    assert os.path.exists(f"{root}/t/merged/1/_SUCCESS")
