"""JSON array files are read by many tasks, wherever the cuts between them fall."""

from __future__ import annotations

import json

import pytest

from plantilla.sources.json_arrays import read_array_elements

# Made-up documents: braces, brackets, quotes and backslashes in strings, nesting, and elements that aren't objects.
DOCUMENTS = [{"n": i, "a": 'x}"{[ \\ñ€😀' * (i % 5), "b": {"c": [1, {"d": "}"}], "e": '\\"}'}} for i in range(40)]
DOCUMENTS += [3, "t}x", None, [1, {"q": 2}], {}, True]


@pytest.fixture
def block_size(spark):
    """Sets how many bytes one task reads."""

    def set_size(size: int) -> None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)

    yield set_size
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("size", [1 << 27, 1000, 61])
def test_elements_are_the_same_wherever_a_file_is_cut(spark, tmp_path, block_size, size):
    (tmp_path / "compact.json").write_text(json.dumps(DOCUMENTS, ensure_ascii=False), encoding="utf-8")
    (tmp_path / "indented.json").write_text(json.dumps(DOCUMENTS, indent=2) + "\n", encoding="utf-8")
    (tmp_path / "empty.json").write_text(" [ ]\n", encoding="utf-8")
    block_size(size)
    rows = [r.documento for r in read_array_elements(spark, str(tmp_path)).collect()]

    def plain(text):
        return text if text in (None, "t}x") else json.loads(text)

    found = sorted(json.dumps(plain(r)) for r in rows)
    assert found == sorted(json.dumps(d) for d in DOCUMENTS * 2)


@pytest.mark.parametrize("text", ['{"a": 1}', '[{"a": 1}', '[{"a": 1},', '[{"a": 1}] [{"b": 2}]', '[{"a": 1} {"b": 1}]', '[{"a": 1}, ]', '[{"a": "x}'])
def test_a_file_that_is_not_one_array_fails(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text, encoding="utf-8")
    with pytest.raises(Exception, match="JSON array|MALFORMED"):
        read_array_elements(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("size", [1000, 61])
def test_large_files_are_cut_and_small_ones_are_not(spark, tmp_path, block_size, size):
    (tmp_path / "compact.json").write_text(json.dumps(DOCUMENTS, ensure_ascii=False), encoding="utf-8")
    (tmp_path / "indented.json").write_text(json.dumps(DOCUMENTS, indent=2) + "\n", encoding="utf-8")
    (tmp_path / "empty.json").write_text(" [ ]\n", encoding="utf-8")
    block_size(size)
    ways = [[r.documento for r in read_array_elements(spark, str(tmp_path), small).collect()] for small in (0, 3000, 1 << 20)]
    assert len(ways[0]) == 2 * len(DOCUMENTS)
    by_value = [sorted(json.dumps(json.loads(x)) if x and x[0] in "[{" else str(x) for x in way) for way in ways]
    assert by_value[0] == by_value[1] == by_value[2]


@pytest.mark.parametrize("text", ['{"a": 1}', '[{"a": 1}', '[{"a": 1},', '[{"a": 1}] [{"b": 2}]', '[{"a": 1} {"b": 1}]', '[{"a": 1}, ]', '[{"a": "x}'])
def test_a_large_file_that_is_not_one_array_fails(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text, encoding="utf-8")
    with pytest.raises(Exception, match="JSON array|MALFORMED"):
        read_array_elements(spark, str(tmp_path), small_file=0).collect()
