"""The divergence report against its SQL, and skybands against all pairs."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from plantilla.llm.skyband import skyband
from plantilla.llm.source_divergence import divergence_report, reference_sql, share, source_divergence
from tests.compare import assert_same


@pytest.mark.parametrize("k", [1, 7, 60])
def test_skyband_matches_all_pairs(k):
    draw = np.random.default_rng(k)
    for size in (0, 1, 50, 4000):
        high = draw.zipf(1.6, size).clip(0, 10**6)
        low = high + draw.zipf(1.4, size).clip(0, 10**6)
        early = draw.permutation(size)
        dominated = (high[None] >= high[:, None]) & (low[None] <= low[:, None]) & (early[None] < early[:, None])
        assert skyband(high, low, early, k).tolist() == np.flatnonzero(dominated.sum(axis=1) < k).tolist()


def test_shares_are_exact():
    counts = np.array([0, 1, 12345, 10**15])
    assert share(counts, 10**15 + 7).tolist() == [1 + 10**9 * (int(c) + 1) // (10**15 + 7) for c in counts]


def _duck(documents) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.register("rows", documents)
    con.execute("CREATE TABLE documents AS SELECT * FROM rows")
    return con


def test_report_matches_sql(spark, sf_small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf_small}/documents.parquet'")
    assert_same(divergence_report(spark, sf_small), con, reference_sql())


def test_odd_rows_match_sql(spark):
    texts = ["a B c", "a b C 1", "á a\tb", "b b b", None, "", "é é", "É é x", "x é", "word " * 20_000, "日本 a", "a"] * 3
    rows = [(i // 2, t, [None, "en", "xx", ""][i % 4], [None, "s1", "s2"][i % 3], "v") for i, t in enumerate(texts)]
    rows += [(99, "once only", "alone", "s1", "v"), (98, None, "alone", "s2", "v")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, term string").repartition(3)
    assert_same(source_divergence(docs), _duck(docs.toPandas()), reference_sql())
    assert source_divergence(docs.limit(0)).count() == 0
