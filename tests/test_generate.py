"""The sample-data generator: repeatable at any partitioning, keys consistent."""

from __future__ import annotations

import datetime as dt

from plantilla.plans.generate import (
    DEPARTMENT_TITLES,
    GeneratorConfig,
    gen_assignments,
    gen_employees,
    gen_keys,
    gen_reviews,
    generate_assignments,
    generate_employees,
    generate_keys,
    generate_reviews,
)


def test_same_rows_on_any_partitioning(spark):
    a = GeneratorConfig(employees=10050, partitions=1)
    b = GeneratorConfig(employees=10050, partitions=8)
    ea = generate_employees(generate_keys(spark, a), a)
    eb = generate_employees(generate_keys(spark, b), b)
    assert ea.exceptAll(eb).count() == 0 and eb.exceptAll(ea).count() == 0
    assert ea.select("email").distinct().count() == 10050


def test_domains_and_key_consistency(spark):
    cfg = GeneratorConfig(employees=500, as_of=dt.date(2026, 3, 15))
    keys = generate_keys(spark, cfg)
    emp = generate_employees(keys, cfg).collect()
    for r in emp:
        assert r.puesto in DEPARTMENT_TITLES[r.departamento]
        assert 18500 <= int(r.sueldo) <= 91000 and 0 <= int(r.antiguedad) <= 27
    asg = generate_assignments(keys, cfg).collect()
    assert all(12 <= r.horas_trabajadas <= 236 for r in asg)
    rev = generate_reviews(keys, cfg).collect()
    assert all("2025-09-16" <= r.fecha_ultima_evaluacion <= "2026-03-14" for r in rev)
    assert {r.email for r in emp} == {r.email for r in asg} == {r.email for r in rev}


def test_review_ids_carry_load_time(spark):
    from pyspark.sql import functions as F

    from plantilla.operators.profile import late_loads, load_day

    cfg = GeneratorConfig(employees=300)
    rev = generate_reviews(generate_keys(spark, cfg), cfg)
    delay = F.datediff(load_day("_id"), F.to_date("fecha_ultima_evaluacion"))
    assert rev.select(F.min(delay), F.max(delay)).first() == (0, 2)
    assert rev.select("_id").distinct().count() == 300 and late_loads(rev).count() == 0


def test_every_person_gets_a_new_key_in_all_sources(spark, sf_small):
    people = {r.email for r in spark.read.parquet(f"{sf_small}/empleados.parquet").select("email").collect() if r.email and r.email.strip(" ")}
    keys = {r.email_original: r.email for r in gen_keys(spark, sf_small).collect()}
    assert set(keys) == people and len(set(keys.values())) == len(people) and not people & set(keys.values())
    for source in (gen_employees, gen_assignments, gen_reviews):
        assert {r.email for r in source(spark, sf_small).select("email").collect()} == set(keys.values())
