"""Cleaning, join and mart rules on hand-built rows, against brute force."""

from __future__ import annotations

import random

from plantilla.operators.clean import dedup_by_key, distinct_rows, filter_positive, filter_range_if_present
from plantilla.plans.employee_mart import build_mart
from plantilla.schemas import ASSIGNMENT, EMPLOYEE_TEXT, REVIEW


def test_dedup_survivor_does_not_depend_on_partitioning(spark):
    rows = [(f"k{i % 7}", str(random.Random(i).randint(0, 9)), f"v{i}") for i in range(200)] + [(None, "1", "n1"), (None, "0", "n2")]
    df = spark.createDataFrame(rows, "k string, a string, b string")
    one = sorted(dedup_by_key(df.repartition(1), "k").collect(), key=str)
    many = sorted(dedup_by_key(df.repartition(13), "k").collect(), key=str)
    assert one == many
    assert len(one) == 8
    by_key = {r.k: (r.a, r.b) for r in one}
    for k in by_key:
        assert by_key[k] == min((a, b) for kk, a, b in rows if kk == k)


def test_dedup_ordered_latest(spark):
    df = spark.createDataFrame([("1", "a", "x"), ("3", "a", "y"), ("2", "a", "z"), ("4", None, "w")], "_id string, email string, r string")
    got = {r.email: r._id for r in dedup_by_key(df, "email", order="_id").collect()}
    assert got == {"a": "3", None: "4"}


def test_distinct_rows_null_equals_null(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a ", None)], "e string, p string")
    assert distinct_rows(df).count() == 2


def test_positive_and_optional_range(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (None,)], "sueldo int")
    assert [r.sueldo for r in filter_positive(df).collect()] == [1]
    hours = spark.createDataFrame([(v,) for v in [-1, 0, 250, 251, None]], "horas_trabajadas int")
    assert sorted(r.horas_trabajadas for r in filter_range_if_present(hours, "horas_trabajadas", 0, 250).collect()) == [0, 250]
    no_hours = spark.createDataFrame([("a",)], "email string")
    assert filter_range_if_present(no_hours, "horas_trabajadas", 0, 250).count() == 1


def _mart(spark, emp, asg, rev):
    return build_mart(
        spark.createDataFrame(emp, EMPLOYEE_TEXT),
        spark.createDataFrame(asg, ASSIGNMENT),
        spark.createDataFrame(rev, REVIEW),
    )


def test_mart_edge_cases(spark):
    # Made-up employees: each row changes one thing about an otherwise valid employee.
    emp = [
        ("A", "ok@x", "IT", "Dev", "30000", "0"),
        ("B", "dup@x", "IT", "Dev", "0", "1"),
        ("B2", "dup@x", "IT", "Dev", "40000", "1"),
        ("C", "\t", "RRHH", "T", " 45000 ", "30"),
        ("D", "pad@x ", "IT", "Dev", "50000", "2"),
        ("E", "low@x", "IT", "Dev", "14999", "2"),
        ("F", "edge@x", "", "Dev", "120000", "2"),
        ("G", "bad@x", "IT", "Dev", "abc", "2"),
        ("H", "   ", "IT", "Dev", "30000", "2"),
        ("I", "frac@x", "007", "Dev", "29999.9", "31"),
    ]
    asg = [(e[1].strip() if e[1] == "pad@x " else e[1], "P", 100, "R") for e in emp] + [("ok@x", "Q", 50, "R2")]
    rev = [(f"{i:024x}", e[1], "Muy Alto", "fb", "2025-01-01") for i, e in enumerate(emp)]
    got = {r.email: r for r in _mart(spark, emp, asg, rev).collect()}
    # B (salary 0) is the least row of dup@x, so the valid duplicate is lost too.
    assert sorted(got) == ["\t", "edge@x", "ok@x"]
    assert got["ok@x"].categoria_sueldo == "Medio" and got["ok@x"].proyecto == "P" and got["ok@x"].horas_trabajadas == 100
    assert got["\t"].sueldo == 45000 and got["\t"].categoria_sueldo == "Medio"
    assert got["edge@x"].departamento is None or got["edge@x"].departamento == ""
    assert all(r.nivel_rendimiento == r.rendimiento for r in got.values())


def test_mart_laws_against_brute_force(spark):
    rnd = random.Random(7)
    keys = [f"k{i}@x" for i in range(40)] + ["K0@x", " k1@x", None, "", " "]
    emp = [(f"n{i}", rnd.choice(keys), rnd.choice(["IT", "", None, "Ventas"]), "p", rnd.choice(["20000", "abc", "50000.5", "0", None]), rnd.choice(["1", "-1", "31", " 5 "])) for i in range(150)]
    asg = [(rnd.choice(keys), rnd.choice(["P", None]), rnd.choice([0, 250, 251, None, 100]), "r") for _ in range(150)]
    rev = [(f"{i:024x}", rnd.choice(keys), rnd.choice(["Alto", None]), "f", "d") for i in range(150)]
    got = {r.email: r for r in _mart(spark, emp, asg, rev).collect()}

    def lenient(s):
        if s is None:
            return None
        t = s.strip(" \t\r\n\f\x0b")
        head = t.split(".")[0]
        ok = t.replace(".", "", 1).lstrip("+-").isdigit() or (t.lstrip("+-").startswith(".") and t.lstrip("+-")[1:].isdigit()) or t.lstrip("+-") == "."
        if not ok:
            return None
        if head.strip("+-") == "":
            return 0
        v = int(head)
        return v if -(2**31) <= v < 2**31 else None

    def blank(k):
        return k is None or k.strip(" ") == ""

    def survivor(rows, key_idx, order=None):
        out = {}
        for r in rows:
            k = r[key_idx]
            rest = tuple((x is not None, x) for j, x in enumerate(r) if j != key_idx)
            if order is not None:
                cand = (r[order], r)
                if k not in out or cand[0] > out[k][0]:
                    out[k] = cand
            elif k not in out or rest < out[k][0]:
                out[k] = (rest, r)
        return {k: v[1] for k, v in out.items()}

    e = {k: r for k, r in survivor(emp, 1).items() if not blank(k)}
    e = {k: r for k, r in e.items() if lenient(r[4]) is not None and 15000 <= lenient(r[4]) <= 120000 and lenient(r[5]) is not None and 0 <= lenient(r[5]) <= 30}
    a = {k: r for k, r in survivor(asg, 0).items() if not blank(k) and r[2] is not None and 0 <= r[2] <= 250}
    v = {k: r for k, r in survivor(rev, 1, order=0).items() if not blank(k)}
    want = set(e) & set(a) & set(v)
    assert set(got) == want
    for k in want:
        assert got[k].sueldo == lenient(e[k][4]) and got[k].proyecto == a[k][1]
        assert got[k].horas_trabajadas == a[k][2] and got[k].rendimiento == v[k][2]


def test_job_names_missing_required_column(spark, tmp_path):
    import pytest

    from plantilla.plans.employee_mart import MartConfig, run_employee_mart
    from plantilla.sources.tables import SourceSpec

    emp = spark.createDataFrame([("a", "e@x", "IT", "p", "30000", "1")], EMPLOYEE_TEXT)
    no_hours = spark.createDataFrame([("e@x", "P", "R")], "email string, proyecto string, rol string")
    rev = spark.createDataFrame([("1", "e@x", "Alto", "f", "d")], REVIEW)
    paths = {}
    for name, df in [("e", emp), ("a", no_hours), ("r", rev)]:
        paths[name] = str(tmp_path / name)
        df.write.parquet(paths[name])
    cfg = MartConfig(
        SourceSpec("parquet", paths["e"]),
        SourceSpec("parquet", paths["a"]),
        SourceSpec("parquet", paths["r"]),
        str(tmp_path / "out"),
        table="plantilla_test_db.missing_hours",
    )
    with pytest.raises(ValueError, match="horas_trabajadas"):
        run_employee_mart(spark, cfg)
    assert not (tmp_path / "out").exists()


def test_cleaning_is_idempotent_and_mart_keys_are_the_intersection(spark, sf_small):
    from plantilla.plans.employee_mart import clean_assignments, clean_employees, clean_reviews
    from plantilla.plans.steps import assignments, employees, reviews

    e, a, r = employees(spark, sf_small), assignments(spark, sf_small), reviews(spark, sf_small)
    for clean, raw in [(clean_employees, e), (clean_assignments, a), (clean_reviews, r)]:
        once = clean(raw)
        twice = clean(once)
        assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    mart = build_mart(e, a, r)
    keys = [row.email for row in mart.select("email").collect()]
    assert len(keys) == len(set(keys))
    inter = clean_employees(e).select("email").intersect(clean_assignments(a).select("email")).intersect(
        clean_reviews(r).select("email")
    )
    assert set(keys) == {row.email for row in inter.collect()}


def test_dedup_keeps_odd_column_names(spark):
    df = spark.createDataFrame([("k", "2", "b"), ("k", "1", "a")], "`e.mail` string, `antigüedad` string, `x y` string")
    out = dedup_by_key(df, "e.mail")
    assert out.columns == ["e.mail", "antigüedad", "x y"] and [tuple(r) for r in out.collect()] == [("k", "1", "a")]


def test_join_deals_out_the_rows_of_frequent_keys(spark, monkeypatch):
    from collections import Counter

    from plantilla.operators import combine

    monkeypatch.setattr(combine, "BLOCK_ROWS", 7)
    # made-up rows: keys that are frequent on both sides, on one side or on none, null keys and equal rows
    a = [("hot", i % 40) for i in range(50)] + [("left", i) for i in range(20)] + [("right", 1), ("rare", 2), ("alone", 3), (None, 4)]
    b = [("hot", i) for i in range(30)] + [("left", 5)] + [("right", i) for i in range(25)] + [("rare", 6), (None, 7)]
    left, right = spark.createDataFrame(a, "k string, x int"), spark.createDataFrame(b, "j string, y int")
    found = combine.join_inner(left, right, "k", "j")
    assert found.columns == ["k", "x", "j", "y"]
    assert Counter(tuple(r) for r in found.collect()) == Counter((*p, *q) for p in a for q in b if p[0] == q[0] and p[0])
    sides = combine.join_inner(left.where("k = 'hot'"), right, "k", "j")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = sides.selectExpr("spark_partition_id() AS task").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert tasks > 3
