"""Physical-plan checks of the employee job: shuffles, pushdown, no Python."""

from __future__ import annotations

import os

from plantilla.plans.employee_mart import build_mart
from plantilla.plans.steps import assignments, employees, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_shuffle_per_source_and_no_python(spark, sf_small):
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mart = build_mart(employees(spark, sf_small), assignments(spark, sf_small), reviews(spark, sf_small))
        mart.collect()
        plan = mart._jdf.queryExecution().executedPlan().toString()
        final = plan.split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)
    assert final.count("Exchange hashpartitioning") == 3, final
    assert "SortMergeJoin" in final
    for python in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert python not in final


def test_blank_key_filter_reaches_the_scan(spark, sf_small):
    mart = build_mart(employees(spark, sf_small), assignments(spark, sf_small), reviews(spark, sf_small))
    plan = _plan(mart)
    assert plan.count("PushedFilters: [IsNotNull(email)]") == 3


def test_scans_read_only_needed_columns(spark, sf_small):
    from plantilla.plans.quality import unmatched_keys

    plan = _plan(unmatched_keys(spark, sf_small))
    assert "ReadSchema: struct<email:string>" in plan
    assert "rendimiento" not in plan and "sueldo" not in plan


def test_source_folder_is_never_written(spark, sf_small):
    before = sorted(os.listdir(sf_small))
    from plantilla.plans.employee_mart import employee_mart

    employee_mart(spark, sf_small).count()
    assert sorted(os.listdir(sf_small)) == before


def test_dedup_pre_aggregates_a_hot_key(spark):
    from pyspark.sql import functions as F

    from plantilla.operators.clean import dedup_by_key

    # A third of the rows share one key, as a shared mailbox would.
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot@x")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("email"),
        (F.col("id") % 97).cast("string").alias("v"),
    )
    out = dedup_by_key(rows.repartition(6), "email")
    plan = _plan(out)
    assert "partial_min" in plan
    got = {r.email: r.v for r in out.collect()}
    assert len(got) == 2001 and got["hot@x"] == "0"
