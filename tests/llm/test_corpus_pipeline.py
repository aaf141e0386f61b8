"""The stages of the corpus pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, id string, _chosen_row int, label int"


def prose(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice("abcdefgh") + draw.choice(["lo", "mi", "ta", "re"]) + str(draw.randrange(99)) for _ in range(n))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Made-up documents: good ones and shouting ones, copies, a benchmark passage, and rows with nulls or shared ids."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    draw = random.Random(11)
    good = {i: prose(draw, 60) for i in range(1, 200)}
    bad = {i: prose(draw, 60).upper().replace(" ", "!! ") for i in range(201, 300)}
    item = prose(draw, 14)
    texts = [*good.items(), *bad.items(), (400, good[1]), (401, good[2] + " end"), (402, f"{good[3][:150]} {item} {prose(draw, 40)}")]
    texts += [(5, good[5]), (5, good[5]), (6, prose(draw, 60)), (None, prose(draw, 60)), (None, None), (403, None), (404, ""), (405, prose(draw, 60) * 400)]
    rows = [(i, t, "en" if (i or 0) % 3 else None, f"s{(i or 0) % 2}" if (i or 0) % 5 else None, None, 1, "x", 2, 0) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i in good] + [(i, 0) for i in bad] + [(None, 1), (7, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("i", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def after(spark, source, stage):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, source)
    assert kept.schema == docs.schema
    return docs.collect(), kept.collect()


def test_rejected_documents_go_and_good_ones_stay(spark, source):
    before, kept = after(spark, source, "quality classifier")
    ids = {r.doc_id for r in kept}
    assert not ids & set(range(201, 300)) and set(range(1, 200)) <= ids
    assert [r.doc_id for r in kept].count(5) == [r.doc_id for r in before].count(5)


def test_one_document_of_each_class_stays(spark, source):
    before, kept = after(spark, source, "near duplicates")
    ids = [r.doc_id for r in kept]
    assert {r.doc_id for r in before} - set(ids) == {400, 401}
    assert ids.count(5) == 1 and ids.count(6) == 2 and ids.count(None) == 2


def test_documents_with_benchmark_passages_go(spark, source):
    before, kept = after(spark, source, "benchmark decontamination")
    assert {r.doc_id for r in before} - {r.doc_id for r in kept} == {402} and len(kept) == len(before) - 1


def test_mixture_keeps_about_its_share(spark, source):
    before, kept = after(spark, source, "mixing to target weights")
    size = [sum(len((r.text or "").split()) for r in rows if r.doc_id != 405) for rows in (before, kept)]
    assert 0.4 * size[0] < size[1] <= size[0]


def test_whole_pipeline_and_empty_tables(spark, source, tmp_path):
    found = corpus_pipeline.run(spark, source).collect()
    assert len(found) > 100 and min(r.start for r in found) == 0 and not {r.doc_id for r in found} & {400, 401, 402, *range(201, 300)}
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{source}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
