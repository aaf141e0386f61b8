"""Unusual salaries against exact ranks, and the weights of staff samples, on made-up publications."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from plantilla.plans.history import publications
from plantilla.plans.salaries import salary_outliers, weighted_staff_sample

DATES = [dt.date(2024, 6, 30), dt.date(2024, 12, 31), dt.date(2025, 6, 30)]


@pytest.fixture(scope="module")
def staff(spark, tmp_path_factory):
    draw = random.Random(5)
    rows = [(DATES[0], "old@x", "IT", "Dev", 10**6, 50)]
    for i in range(9000):
        department = draw.choice(["IT", "IT", "IT", None])
        pay = None if i % 50 == 0 else int(draw.lognormvariate(10.3, 0.4)) if i > 3 else 9
        rows += [(d, f"e{i}@x", department, draw.choice(["Dev", None]), pay and pay + 500 * k, draw.choice([None, 0, -5, *range(1, 250)])) for k, d in enumerate(DATES)]
    rows.append((DATES[2], "alone@x", "Ventas", "Jefe", 1, 7))
    path = tmp_path_factory.mktemp("salaries")
    table = spark.createDataFrame(rows, "fecha_publicacion date, email string, departamento string, puesto string, sueldo int, horas_trabajadas int")
    table.repartition(7).write.parquet(str(path / "publicaciones_empleados.parquet"))
    return str(path), rows


@pytest.mark.parametrize("period", [(None, None), ("2024-07-01", None), (None, "2024-12-31"), ("2025-06-30", "2025-06-30")])
def test_outliers_lie_beyond_quartiles_of_the_period(spark, staff, period):
    low, high = (dt.date.fromisoformat(d) if d else None for d in period)
    rows = [r for r in staff[1] if (not low or r[0] >= low) and (not high or r[0] <= high) and r[4] is not None]
    found = {r.email: r for r in salary_outliers(spark, staff[0], *period).collect()}
    assert len(found) > 20
    for group in {r[2:4] for r in rows}:
        pay = sorted(r[4] for r in rows if r[2:4] == group)
        own = [r for r in found.values() if (r.departamento, r.puesto) == group]
        for q1, q3 in {(r.q1, r.q3) for r in own}:
            for q, rank in ((q1, 0.25), (q3, 0.75)):
                assert sum(x < q for x in pay) <= (rank + 0.01) * len(pay) and sum(x <= q for x in pay) >= (rank - 0.01) * len(pay)
            far = 1.5 * (q3 - q1)
            latest = max(r[0] for r in rows)
            want = {r[1] for r in rows if r[0] == latest and r[2:4] == group and not q1 - far <= r[4] <= q3 + far}
            assert {r.email for r in own} == want
    assert "alone@x" not in found


def test_sample_favours_hours_and_repeats(spark, staff, tmp_path):
    rows = [r for r in staff[1] if r[0] == DATES[2] and (r[5] or 0) > 0]
    found = {tuple(r) for r in weighted_staff_sample(spark, staff[0]).collect()}
    assert found <= {(r[1], r[2], r[5]) for r in rows}
    spark.read.parquet(f"{staff[0]}/publicaciones_empleados.parquet").repartition(2, "puesto").write.parquet(str(tmp_path / "publicaciones_empleados.parquet"))
    assert {tuple(r) for r in weighted_staff_sample(spark, str(tmp_path)).collect()} == found
    assert {tuple(r) for r in weighted_staff_sample(spark, staff[0], seed=2).collect()} != found
    for department, size in (("IT", 1000), (None, 1000), ("Ventas", 1)):
        hours = [r[5] for r in rows if r[2] == department]
        drawn = [h for _, d, h in found if d == department]
        assert len(drawn) == size
        if department == "IT":
            mean = sum(hours) / len(hours)
            deviation = (sum((h - mean) ** 2 for h in hours) / len(hours)) ** 0.5
            assert abs(sum(drawn) / size - sum(h * h for h in hours) / sum(hours)) < 0.15 * deviation


def test_some_columns_of_publications_keep_all_rows_that_differ_elsewhere(spark, tmp_path):
    # made-up rows: one occurs twice, and two differ only in which column is null
    rows = [("a@x", 1, "p", None), ("a@x", 1, "p", None), ("a@x", 1, None, "p"), ("a@x", 1, "q", None), (None, 2, None, None)]
    spark.createDataFrame(rows, "email string, sueldo int, proyecto string, rol string").write.parquet(str(tmp_path / "publicaciones_empleados.parquet"))
    found = publications(spark, str(tmp_path), "email", "sueldo")
    assert found.columns == ["email", "sueldo"]
    assert sorted(tuple(r) for r in found.where("email = 'a@x'").collect()) == [("a@x", 1)] * 3
    assert found.count() == 4
