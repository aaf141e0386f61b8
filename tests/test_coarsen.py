"""Coarsened rows keep everybody among at least k people, and no group is larger than needed."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from plantilla.operators.coarsen import _with_cuts, coarsen

SCHEMA = "dept string, pay int, rating string"


def _order(value):
    return (value is not None, value if value is not None else 0)


@pytest.mark.parametrize("k", [2, 5])
def test_groups_are_large_enough_apart_and_cannot_be_cut(spark, k):
    random.seed(k)
    # made-up staff, with nulls and many equal rows
    rows = [(random.choice(["IT", "Ñ", "a", None, ""]), random.choice([None, *range(12)]), random.choice("XYZ")) for _ in range(150)]
    rows += [("IT", 3, "X")] * 40
    found = coarsen(spark.createDataFrame(rows, SCHEMA), ["dept", "pay"], ["rating"], k).collect()
    assert Counter(r.rating for r in found) == Counter(r[2] for r in rows)

    sizes = Counter(tuple(r)[:4] for r in found)
    members = defaultdict(list)
    for dept, pay, _ in rows:
        inside = [g for g in sizes if _order(g[0]) <= _order(dept) <= _order(g[1]) and _order(g[2]) <= _order(pay) <= _order(g[3])]
        assert len(inside) == 1
        members[inside[0]].append((dept, pay))
    assert {g: len(m) for g, m in members.items()} == dict(sizes)
    for group in members.values():
        assert len(group) >= k
        for axis in (0, 1):
            values = sorted((row[axis] for row in group), key=_order)
            cuts = [i for i in range(1, len(values)) if values[i] != values[i - 1]]
            assert not any(i >= k and len(values) - i >= k for i in cuts)


def test_too_few_rows_give_no_result(spark):
    assert coarsen(spark.createDataFrame([("IT", 1, "X")] * 3, SCHEMA), ["dept", "pay"], ["rating"], 4).isEmpty()
    assert coarsen(spark.createDataFrame([], SCHEMA), ["dept", "pay"], ["rating"], 4).isEmpty()


def test_a_large_group_is_not_sent_to_one_task(spark, capsys):
    # made-up cells of one group, which a join by group would gather in one place
    cells = spark.range(100).selectExpr("left(CAST(id AS string), 0) AS group", "1L AS n", "array(struct(CAST(NULL AS string) AS text, id AS number)) AS place")
    split = _with_cuts(cells, 10, sent=True)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    split.explain()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert {r.cut.value.number for r in split.collect()} == {49}
