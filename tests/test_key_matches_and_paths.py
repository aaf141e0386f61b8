"""Misspelled keys against all pairs, and document paths against Python's own JSON parser."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict

import pytest

from plantilla.operators.document_paths import document_paths
from plantilla.plans import quality
from plantilla.sources.tables import table_path


def _errors(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _all_pairs(sources: list[set[str]]) -> set[tuple[str, str, int]]:
    keys = set().union(*sources)
    found = set()
    for a in keys:
        others = set().union(*[s for s in sources if a not in s], set()) - {a}
        found |= {(a, b, _errors(a, b)) for b in others if abs(len(a) - len(b)) <= 2 and _errors(a, b) <= 2}
    return found


def test_likely_key_matches_of_the_sources(spark, sf_small):
    tables = ["empleados", "proyectos_empleados", "evaluaciones"]
    sources = [{r.email for r in spark.read.parquet(table_path(sf_small, t)).select("email").collect() if r.email and r.email.strip(" ")} for t in tables]
    found = {tuple(r) for r in quality.likely_key_matches(spark, sf_small).collect()}
    assert found == _all_pairs(sources) and found


def _paths(docs: list[tuple[str, str]]) -> dict:
    found = defaultdict(list)

    def walk(path: str, value, doc_id: str) -> None:
        kinds = {dict: "object", list: "list", str: "string", bool: "boolean", type(None): "null"}
        found[path, kinds.get(type(value), "number")].append(doc_id)
        for name, inside in value.items() if isinstance(value, dict) else []:
            walk(f"{path}.{name}", inside, doc_id)
        for inside in value if isinstance(value, list) else []:
            walk(f"{path}[]", inside, doc_id)

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    for doc_id, text in docs:
        try:
            value = json.loads(text, parse_constant=refuse)
        except ValueError:
            continue
        walk("$", value, doc_id)
    return {k: (len(v), len(set(v)), min(v), max(v)) for k, v in found.items()}


def test_document_paths(spark):
    deep = "[" * 60 + "1" + "]" * 60
    texts = ['{"a":1,"a":{"b":[1,null,{"c":true}],"b.c":"x"},"":1.5e3}', '[1,"x",[],{}]', "3", "null", '"[{"', "{} x", '{"a":', "", '{"a":{"b":"\\u00e9"},"é\\n":-0.1}']
    texts += [deep, json.dumps([{"k": i, f"n{i % 7}": [i]} for i in range(3000)]), '{"big":123456789012345678901234567890123456789012345}']
    docs = [(f"{i:02}", t) for i, t in enumerate(texts)]
    found = document_paths(spark.createDataFrame(docs, "_id string, documento string").repartition(3)).collect()
    assert {(r.path, r.type): tuple(r)[2:] for r in found} == _paths(docs)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_paths_of_the_exports(spark, data_dir, folder):
    source_dir = os.path.join(data_dir, folder)
    docs = [tuple(r) for r in spark.read.parquet(table_path(source_dir, "evaluaciones_json")).select("_id", "documento").collect()]
    found = quality.document_paths(spark, source_dir).collect()
    assert {(r.path, r.type): tuple(r)[2:] for r in found} == _paths(docs)
