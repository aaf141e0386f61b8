"""The employee analytics job.

Reads employees, project assignments and performance reviews; per source,
keeps one row per e-mail *before* validating (so an employee whose surviving
row is invalid is lost even if another duplicate was valid); drops blank
keys, repairs numbers leniently and removes out-of-range values; inner-joins
the three on the exact e-mail; adds the rating level and salary band; writes
Parquet partitioned by department, replacing all earlier output; and
publishes it as a catalog table whose partitions match storage.

Plan shape: one shuffle per source (the deduplicating aggregation, which
pre-aggregates on the map side so a hot key never lands whole in one task);
the joins reuse that hash partitioning on the key, or become broadcasts
when adaptive execution measures a side as small; the write rebalances on
the department so a large department is split over several writers.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantilla import catalog
from plantilla.operators.clean import (
    cast_if_present,
    dedup_by_key,
    filter_blank_keys,
    filter_positive,
    filter_range_if_present,
    filter_ranges,
)
from plantilla.operators.combine import join_sources, project_qualified, rename_columns
from plantilla.operators.derive import band_column, copy_column, drop_column
from plantilla.schemas import (
    ASSIGNMENT,
    EMPLOYEE_TEXT,
    KEY,
    MART,
    MART_DATA_COLUMNS,
    PARTITION_COLUMN,
    QUALIFIED_COLUMNS,
    REVIEW,
)
from plantilla.sinks.files import replace_partitions
from plantilla.sources.tables import SourceSpec, conform, read_source, small_reads

TABLE_PROPERTIES = {"has_encrypted_data": "false"}


@dataclass(frozen=True)
class MartRules:
    """Validation bounds (inclusive) and options of the job."""

    salary_range: tuple[int, int] = (15000, 120000)
    tenure_range: tuple[int, int] = (0, 30)
    hours_range: tuple[int, int] = (0, 250)
    # Review survivor: the latest loaded document (greatest id); None keeps
    # the repeatable default survivor.
    review_order: str | None = "_id"
    drop_rating: bool = False


@dataclass(frozen=True)
class MartConfig:
    """Job parameters: where each source is, where output goes, and the rules.

    ``output_path`` holds one folder for each department. A run replaces them once
    all its rows are written, then empties those of departments that it lacks. A
    run that stops while it writes leaves the table as it was.
    """

    employees: SourceSpec
    assignments: SourceSpec
    reviews: SourceSpec
    output_path: str
    table: str = "empresa_db.empleados_final"
    rules: MartRules = field(default_factory=MartRules)
    properties: dict = field(default_factory=lambda: dict(TABLE_PROPERTIES))


def clean_employees(df: DataFrame, salary=(15000, 120000), tenure=(0, 30)) -> DataFrame:
    """One row per key, then blank keys, unreadable and out-of-range numbers removed."""
    out = dedup_by_key(df, KEY)
    out = filter_blank_keys(out, KEY)
    out = cast_if_present(out, ("sueldo", "antiguedad"))
    out = filter_ranges(out, {"sueldo": salary, "antiguedad": tenure})
    return filter_positive(out, "sueldo")


def clean_assignments(df: DataFrame, hours=(0, 250)) -> DataFrame:
    """One row per key (hours are not summed), then blank keys and bad hours removed."""
    out = dedup_by_key(df, KEY)
    out = filter_blank_keys(out, KEY)
    out = cast_if_present(out, ("horas_trabajadas",))
    return filter_range_if_present(out, "horas_trabajadas", *hours)


def clean_reviews(df: DataFrame, order: str | None = "_id") -> DataFrame:
    """One row per key, then blank keys removed; nothing else is validated."""
    return filter_blank_keys(dedup_by_key(df, KEY, order), KEY)


def build_mart(employees: DataFrame, assignments: DataFrame, reviews: DataFrame, rules: MartRules = MartRules()) -> DataFrame:
    """The 14 published columns from the three raw sources (no write)."""
    e = clean_employees(employees, rules.salary_range, rules.tenure_range)
    a = rename_columns(clean_assignments(assignments, rules.hours_range), {KEY: "email_rds"})
    r = rename_columns(clean_reviews(reviews, rules.review_order), {KEY: "email_mongo"})
    joined = join_sources(e, [(a, "email_rds"), (r, "email_mongo")], KEY)
    out = project_qualified(joined, {"e": e, "a": a, "r": r}, QUALIFIED_COLUMNS)
    out = band_column(copy_column(out, "rendimiento", "nivel_rendimiento"), "sueldo", "categoria_sueldo")
    out = out.select(*MART_DATA_COLUMNS, PARTITION_COLUMN)
    return drop_column(out, "rendimiento", rules.drop_rating)


def read_sources(spark: SparkSession, config: MartConfig) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the three sources with their declared schemas."""
    return (
        read_source(spark, config.employees, EMPLOYEE_TEXT, "employees"),
        read_source(spark, config.assignments, ASSIGNMENT, "assignments"),
        read_source(spark, config.reviews, REVIEW, "reviews"),
    )


def publish(
    spark: SparkSession,
    table: str,
    path: str,
    drop_rating: bool = False,
    properties: dict | None = None,
    replace_stale: bool = False,
) -> DataFrame:
    """Register the written folder as the partitioned table and sync partitions.

    A table already registered over another folder is an error, unless
    ``replace_stale`` re-points it (the table is external: no data is lost).
    """
    schema = MART
    if drop_rating:
        schema = T.StructType([f for f in MART.fields if f.name != "rendimiento"])
    db, _, _ = table.rpartition(".")
    if db:
        catalog.create_database(spark, db)
    existing = catalog.table_location(spark, table)
    if existing is not None and not catalog.same_location(existing, path):
        if not replace_stale:
            raise ValueError(f"table {table} already exists over {existing}, not {path}")
        spark.sql(f"DROP TABLE {catalog.quote(table)}")
    catalog.create_external_table(spark, table, schema, path, [PARTITION_COLUMN], "parquet", properties or TABLE_PROPERTIES)
    catalog.sync_partitions(spark, table)
    # Drop any file listing cached for the table before it is read again.
    spark.sql(f"REFRESH TABLE {catalog.quote(table)}")
    return spark.table(table)


def run_employee_mart(
    spark: SparkSession,
    config: MartConfig,
    employees: DataFrame | None = None,
    assignments: DataFrame | None = None,
    reviews: DataFrame | None = None,
    replace_stale_table: bool = False,
) -> DataFrame:
    """Run the whole job and return the published table, read by name.

    Sources given as DataFrames (for example a source extended by newly
    arrived files) replace the configured ones and are conformed to the same
    declared schemas.
    """
    emp, asg, rev = (None, None, None)
    if employees is None or assignments is None or reviews is None:
        emp, asg, rev = read_sources(spark, config)
    emp = conform(employees, EMPLOYEE_TEXT, "employees") if employees is not None else emp
    asg = conform(assignments, ASSIGNMENT, "assignments") if assignments is not None else asg
    rev = conform(reviews, REVIEW, "reviews") if reviews is not None else rev
    mart = build_mart(emp, asg, rev, config.rules)
    earlier = catalog.table_location(spark, config.table)
    if earlier is not None and not catalog.same_location(earlier, config.output_path) and not replace_stale_table:
        raise ValueError(f"table {config.table} already exists over {earlier}, not {config.output_path}")
    # deduplication sorts all that a task has read
    with small_reads(spark):
        written = replace_partitions(mart, config.output_path, PARTITION_COLUMN)
    return publish_partitions(spark, config, written, replace_stale_table)


def publish_partitions(
    spark: SparkSession, config: MartConfig, written: set[str | None], replace_stale_table: bool = False, among: set[str | None] | None = None
) -> DataFrame:
    """Publish the job's output, without the departments that weren't ``written``, of all or of those ``among`` which they were looked for."""

    def published() -> DataFrame:
        return publish(spark, config.table, config.output_path, config.rules.drop_rating, config.properties, replace_stale_table)

    published()
    if among is None:
        among = {r[0] for r in catalog.partition_values(spark, config.table, PARTITION_COLUMN).collect()}
    if among - written:
        catalog.clear_partitions(spark, config.table, PARTITION_COLUMN, among - written)
        return published()
    return spark.table(config.table)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the job's output folder back with the declared schema."""
    return spark.read.schema(MART).parquet(path)


def source_folder_config(
    spark: SparkSession, source_dir: str, table: str = "empresa_db.empleados_final", rules: MartRules = MartRules()
) -> MartConfig:
    """Job parameters for sources kept as Parquet tables in one folder.

    Output goes below the session's shared checkpoint folder.
    """
    from plantilla.sources.tables import table_path
    from plantilla.workspace import work_dir

    return MartConfig(
        employees=SourceSpec("parquet", table_path(source_dir, "empleados")),
        assignments=SourceSpec("parquet", table_path(source_dir, "proyectos_empleados")),
        reviews=SourceSpec("parquet", table_path(source_dir, "evaluaciones")),
        output_path=work_dir(spark, "tables", table.replace(".", "/")),
        table=table,
        rules=rules,
    )


_SOURCE_PROPERTY = "plantilla.source"


def source_state(spark: SparkSession, config: MartConfig) -> str:
    """Names, sizes and times of the files behind a job's sources, as one short text."""
    paths = [s.location for s in (config.employees, config.assignments, config.reviews)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    n, total = files.agg(F.count("*"), F.sum(state)).first()
    return f"{n} files, {total}"


def employee_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the employee job over a source folder; the published table by name."""
    cfg = source_folder_config(spark, source_dir)
    state = source_state(spark, cfg)
    out = run_employee_mart(spark, cfg, replace_stale_table=True)
    spark.sql(
        f"ALTER TABLE {catalog.quote(cfg.table)} SET TBLPROPERTIES"
        f" ({catalog.literal(_SOURCE_PROPERTY)}={catalog.literal(state)})"
    )
    return out


def published_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published employee table for these sources, running the job if needed.

    Reports read the published table by name; the job runs only when the
    table is missing or was published from other files, or from these files in
    an earlier state.
    """
    cfg = source_folder_config(spark, source_dir)
    if catalog.table_location(spark, cfg.table) is not None:
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {catalog.quote(cfg.table)}").collect()}
        if props.get(_SOURCE_PROPERTY) == source_state(spark, cfg):
            return spark.table(cfg.table)
    return employee_mart(spark, source_dir)


def employee_mart_without_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """The job with the optional drop of the original rating column switched on."""
    cfg = source_folder_config(
        spark, source_dir, table="empresa_db.empleados_final_sin_rendimiento", rules=MartRules(drop_rating=True)
    )
    return run_employee_mart(spark, cfg, replace_stale_table=True)


def _published_config(spark: SparkSession, source_dir: str) -> MartConfig:
    """The job's parameters with the folder that the published table lies in now."""
    cfg = source_folder_config(spark, source_dir)
    return replace(cfg, output_path=catalog.table_location(spark, cfg.table))


def publish_employee_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the job's output folder as a table twice over; the second is a no-op."""
    mart = published_mart(spark, source_dir)
    cfg = _published_config(spark, source_dir)
    publish(spark, cfg.table, cfg.output_path)
    return mart


def scan_partitioned_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the job's output folder back with the declared schema."""
    published_mart(spark, source_dir)
    return read_published(spark, _published_config(spark, source_dir).output_path)


def create_external_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare the published table (a no-op if it exists) and list its columns."""
    published_mart(spark, source_dir)
    cfg = _published_config(spark, source_dir)
    catalog.create_external_table(spark, cfg.table, MART, cfg.output_path, [PARTITION_COLUMN], "parquet", TABLE_PROPERTIES)
    return catalog.table_columns(spark, cfg.table)


def recover_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync the published table's partitions with storage and list them."""
    published_mart(spark, source_dir)
    cfg = _published_config(spark, source_dir)
    catalog.sync_partitions(spark, cfg.table)
    return catalog.partition_values(spark, cfg.table, PARTITION_COLUMN)


def infer_parquet_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the job's output folder with columns and partitions discovered."""
    published_mart(spark, source_dir)
    cfg = _published_config(spark, source_dir)
    name = "empresa_db.empleados_final_descubierta"
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {catalog.quote(name)}")
    return catalog.infer_parquet_table(spark, name, cfg.output_path)
