"""Data-quality reports over the raw sources of the employee job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantilla.operators import document_paths as paths
from plantilla.operators import profile
from plantilla.operators.near_keys import likely_matches
from plantilla.plans.raw_inputs import review_documents
from plantilla.plans.steps import assignments, employees, reviews


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "empleados": employees(spark, source_dir).select("email"),
        "proyectos_empleados": assignments(spark, source_dir).select("email"),
        "evaluaciones": reviews(spark, source_dir).select("email"),
    }


def unmatched_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys the job's inner joins drop because a source lacks them."""
    src = _sources(spark, source_dir)
    out = profile.unmatched_keys(src)
    return out.withColumnsRenamed({"in_proyectos_empleados": "in_proyectos"}).select(
        "email", "in_empleados", "in_proyectos", "in_evaluaciones"
    )


def likely_key_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """For keys that the job's inner joins drop, the addresses they were probably meant to be."""
    return likely_matches(_sources(spark, source_dir))


def key_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that differ only by case or outer white space across rows."""
    return profile.key_variants(list(_sources(spark, source_dir).values()))


def conflicting_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee keys carried by differing rows."""
    return profile.conflicting_duplicates(employees(spark, source_dir))


def multi_project_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with several projects, which the job collapses to one row."""
    return profile.multi_project_keys(assignments(spark, source_dir))


def approx_distinct_keys_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct non-blank keys per source, to size joins."""
    return profile.approx_distinct_keys(_sources(spark, source_dir))


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking each of the job's rules, per source."""
    e = profile.rule_counts(employees(spark, source_dir), "empleados", profile.employee_rules())
    a = profile.rule_counts(assignments(spark, source_dir), "proyectos_empleados", profile.assignment_rules())
    r = profile.rule_counts(reviews(spark, source_dir).select("email"), "evaluaciones", profile.review_rules())
    return e.unionByName(a).unionByName(r)


def department_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department values that differ only by case or padding, which the
    published table keeps as separate partitions."""
    out = profile.value_variants(employees(spark, source_dir).select("departamento"), "departamento")
    return out.select("norm_departamento", "variants", "rows")


def salary_text_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary texts the lenient reading changes or rejects, with counts."""
    return profile.repaired_texts(employees(spark, source_dir).select("sueldo"), "sueldo")


def late_loaded_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews loaded 30 or more days after their review date, per load month."""
    return profile.late_loads(reviews(spark, source_dir).select("_id", "fecha_ultima_evaluacion"))


def review_date_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How review dates are written, so the text can later be parsed safely."""
    return profile.date_text_formats(reviews(spark, source_dir).select("fecha_ultima_evaluacion"), "fecha_ultima_evaluacion")


def hours_lost_by_collapse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project: hours of all valid assignment rows against the hours the
    published table keeps after collapsing each employee to one row."""
    from pyspark.sql import functions as F

    from plantilla.functions import is_not_blank
    from plantilla.plans.employee_mart import published_mart

    valid = assignments(spark, source_dir).where(is_not_blank("email") & F.col("horas_trabajadas").between(0, 250))
    before = valid.groupBy("proyecto").agg(F.sum(F.col("horas_trabajadas").cast("bigint")).alias("horas_validas"))
    kept = (
        published_mart(spark, source_dir)
        .groupBy("proyecto")
        .agg(F.sum(F.col("horas_trabajadas").cast("bigint")).alias("horas_publicadas"))
    )
    return before.join(kept, before["proyecto"].eqNullSafe(kept["proyecto"]), "full_outer").select(
        F.coalesce(before["proyecto"], kept["proyecto"]).alias("proyecto"),
        F.coalesce("horas_validas", F.lit(0)).cast("bigint").alias("horas_validas"),
        F.coalesce("horas_publicadas", F.lit(0)).cast("bigint").alias("horas_publicadas"),
    )


def review_coverage_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department: cleaned employees, and how many of them the inner joins
    drop for lack of a cleaned assignment or a cleaned review."""
    from pyspark.sql import functions as F

    from plantilla.plans import steps

    e = steps.clean_employees(spark, source_dir).select("email", "departamento")
    a = steps.clean_assignments(spark, source_dir).select("email").withColumn("con_asignacion", F.lit(True))
    r = steps.clean_reviews(spark, source_dir).select("email").withColumn("con_evaluacion", F.lit(True))
    joined = e.join(a, "email", "left").join(r, "email", "left")
    return joined.groupBy("departamento").agg(
        F.count(F.lit(1)).alias("empleados"),
        F.count(F.when(F.col("con_asignacion").isNull(), 1)).alias("sin_asignacion"),
        F.count(F.when(F.col("con_evaluacion").isNull(), 1)).alias("sin_evaluacion"),
    )


def rating_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating texts with the canonical level they spell, and their counts."""
    return profile.rating_levels(reviews(spark, source_dir).select("rendimiento"), "rendimiento")


def document_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field path of the exported review documents, with its types and counts."""
    return paths.document_paths(review_documents(spark, source_dir))
