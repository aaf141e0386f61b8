"""Raw inputs: employee CSV lines and exported review documents.

Newly arrived employee files come as raw lines and review exports as raw
JSON text. They are parsed in place (no shuffle), malformed lines and
documents are quarantined, and the parsed rows can extend the job's sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantilla import catalog
from plantilla.operators.combine import union_sources
from plantilla.plans import employee_mart as job
from plantilla.schemas import CSV_LINES, EMPLOYEE_COLUMNS, EMPLOYEE_TEXT, RAW_DOCUMENTS
from plantilla.sources import csv_lines, documents
from plantilla.sources.tables import read_table, table_path
from plantilla.workspace import work_dir


def employee_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "empleados_lineas", CSV_LINES)


def review_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "evaluaciones_json", RAW_DOCUMENTS)


def scan_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee records parsed from the raw lines of the CSV files; malformed lines go to the quarantine."""
    lines = employee_lines(spark, source_dir)
    write_quarantine(work_dir(spark, "quarantine", "scan_csv"), lines=lines)
    return csv_lines.parse_employee_lines(lines)


def malformed_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that do not parse into the six employee columns."""
    return csv_lines.malformed_lines(employee_lines(spark, source_dir))


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review documents conformed to the five-column text schema; invalid ones go to the quarantine."""
    docs = review_documents(spark, source_dir)
    write_quarantine(work_dir(spark, "quarantine", "conform_schema"), docs=docs)
    return documents.conform_documents(docs)


def malformed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exported review documents that are not valid JSON."""
    return documents.malformed_documents(review_documents(spark, source_dir))


def write_quarantine(folder: str, lines: DataFrame | None = None, docs: DataFrame | None = None) -> None:
    """Keep malformed lines and documents, with their file and line or id."""
    if lines is not None:
        csv_lines.malformed_lines(lines).write.mode("overwrite").parquet(f"{folder}/lineas")
    if docs is not None:
        documents.malformed_documents(docs).write.mode("overwrite").parquet(f"{folder}/documentos")


def employee_mart_with_new_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee job with the employee file extended by newly arrived CSV
    files and the reviews extended by exported review documents."""
    table = "empresa_db.empleados_final_con_altas"
    cfg = job.source_folder_config(spark, source_dir, table=table)
    lines = employee_lines(spark, source_dir)
    docs = review_documents(spark, source_dir)
    write_quarantine(work_dir(spark, "quarantine", table.replace(".", "/")), lines, docs)
    base_emp, base_asg, base_rev = job.read_sources(spark, cfg)
    new_emp = csv_lines.parse_employee_lines(lines).select(*EMPLOYEE_COLUMNS)
    new_rev = documents.conform_documents(docs)
    return job.run_employee_mart(
        spark,
        cfg,
        employees=union_sources([base_emp, new_emp]),
        assignments=base_asg,
        reviews=union_sources([base_rev, new_rev]),
        replace_stale_table=True,
    )


def scan_catalog_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the employee file under a catalog name and read it by name."""
    catalog.create_database(spark, "empresa_db")
    name = "empresa_db.empleados"
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {catalog.quote(name)}")
    catalog.create_external_table(spark, name, EMPLOYEE_TEXT, table_path(source_dir, "empleados"))
    return spark.table(name)


SOURCE_TABLES = ["empleados", "proyectos_empleados", "evaluaciones", "empleados_lineas", "evaluaciones_json"]


def register_sources(spark: SparkSession, source_dir: str, database: str = "empresa_db") -> DataFrame:
    """Create the namespace and register each raw source table in it.

    Tables are external, over the source folder's files; a registration that
    points elsewhere is replaced. Returns one row per table with its row
    count, counted in one job.
    """
    from pyspark.sql import functions as F

    catalog.create_database(spark, database)
    counts = None
    for name in SOURCE_TABLES:
        table = f"{database}.{name}"
        catalog.register_current(spark, table, table_path(source_dir, name), "parquet")
        part = spark.table(table).agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(database).alias("base_datos"), F.lit(name).alias("tabla"), "filas"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def new_files_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What newly arrived employee files and review exports change in the
    published employee table: employees added, dropped or changed, by e-mail."""
    from plantilla.operators.profile import changes_between

    base = job.published_mart(spark, source_dir)
    extended = employee_mart_with_new_files(spark, source_dir)
    return changes_between(base, extended, "email")
