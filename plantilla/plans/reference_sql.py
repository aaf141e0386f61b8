"""Reference SQL for the named queries, for checking them with another engine.

Each ``sql/<name>.sql`` file states what one query or building block returns,
in portable SQL over relations named ``src_empleados``, ``src_proyectos``,
``src_evaluaciones``, ``src_lineas`` and ``src_documentos``. :func:`compose`
prefixes the building blocks a statement uses as common table expressions,
so every composed statement reads only the raw tables.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

# The statements ship inside the package, so they load from an archive too.
SQL_DIR = resources.files("plantilla.plans") / "sql"

# Raw tables behind the source relations.
SOURCES = {
    "src_empleados": "SELECT * FROM empleados",
    "src_proyectos": "SELECT * FROM proyectos_empleados",
    "src_evaluaciones": "SELECT * FROM evaluaciones",
    "src_lineas": "SELECT * FROM empleados_lineas",
    "src_documentos": "SELECT * FROM evaluaciones_json",
}

# Building blocks each statement reads, besides the source relations.
DEPENDS = {
    "filter_ranges": ["cast_if_present"],
    "filter_positive": ["cast_if_present"],
    "band_column": ["cast_if_present"],
    "join_inner": ["cast_if_present"],
    "join_three_sources": ["join_inner"],
    "project_qualified": ["join_three_sources"],
    "employee_mart": ["clean_employees", "clean_assignments", "clean_reviews"],
    "employee_records": ["csv_fields"],
    "malformed_lines": ["csv_fields"],
    "employees_with_new_records": ["employee_records"],
    "hours_lost_by_collapse": ["employee_mart"],
    "review_coverage_by_department": ["clean_employees", "clean_assignments", "clean_reviews"],
}
for _report in [
    "count_by_group",
    "rating_counts",
    "salary_band_counts",
    "department_band_counts",
    "project_headcount",
    "mart_totals",
    "filter_equals",
    "department_rows",
    "partition_values",
    "employee_mart_without_rating",
]:
    DEPENDS[_report] = ["employee_mart"]


@cache
def load(name: str) -> str:
    return SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def compose_text(body: str, needs: list[str] = ()) -> str:
    """Statement text ``body`` with the source relations and the named blocks it reads."""
    ctes = list(SOURCES.items())
    blocks: list[str] = []
    for n in needs:
        _order(n, blocks)
    ctes += [(b, load(b)) for b in blocks]
    defs = ",\n".join(f"{k} AS (\n{v}\n)" for k, v in ctes)
    return f"WITH {defs}\nSELECT * FROM (\n{body.strip().rstrip(';')}\n)"


def compose(name: str, sources: dict[str, str] | None = None, before: list[str] = ()) -> str:
    """The statement ``name`` with all it reads defined as CTEs.

    ``sources`` replaces source relations (for example a source extended by
    new records); blocks in ``before`` are defined ahead of the sources so
    replacements can read them.
    """
    src = dict(SOURCES)
    overridden = dict(sources or {})
    ctes = [(k, v) for k, v in src.items() if k not in overridden]
    early: list[str] = []
    for b in before:
        _order(b, early)
    ctes += [(b, load(b)) for b in early]
    ctes += list(overridden.items())
    blocks = _order(name, [])[:-1]
    ctes += [(b, load(b)) for b in blocks if b not in early]
    body = ",\n".join(f"{k} AS (\n{v}\n)" for k, v in ctes)
    return f"WITH {body}\nSELECT * FROM (\n{load(name)}\n)"


def mart_with_new_files_sql() -> str:
    """The employee table built from sources extended by new files and documents."""
    return compose(
        "employee_mart",
        sources={
            "src_empleados": load("employees_with_new_records").replace("src_empleados", "base_empleados"),
            "src_evaluaciones": (
                "SELECT * FROM base_evaluaciones UNION ALL SELECT * FROM conform_documents"
            ),
        },
        before=["employee_records", "conform_documents", "base_empleados", "base_evaluaciones"],
    )


def query_sql() -> dict[str, str]:
    """Reference SQL per named query whose result the SQL fully determines."""
    same = {
        "employee_mart": "employee_mart",
        "publish_employee_table": "employee_mart",
        "scan_partitioned_parquet": "employee_mart",
        "infer_parquet_table": "employee_mart",
        "drop_column": "employee_mart_without_rating",
        "count_by_group": "count_by_group",
        "rating_counts": "rating_counts",
        "salary_band_counts": "salary_band_counts",
        "department_band_counts": "department_band_counts",
        "project_headcount": "project_headcount",
        "mart_totals": "mart_totals",
        "filter_equals": "filter_equals",
        "partition_read_department": "department_rows",
        "recover_partitions": "partition_values",
        "create_external_table": "table_columns",
        "clean_employees": "clean_employees",
        "clean_assignments": "clean_assignments",
        "clean_reviews": "clean_reviews",
        "dedup_by_key": "dedup_by_key",
        "dedup_by_key_ordered": "dedup_by_key_ordered",
        "distinct_rows": "distinct_rows",
        "filter_blank_keys": "filter_blank_keys",
        "cast_if_present": "cast_if_present",
        "filter_ranges": "filter_ranges",
        "filter_range_if_present": "filter_range_if_present",
        "filter_positive": "filter_positive",
        "rename_columns": "rename_columns",
        "copy_column": "copy_column",
        "band_column": "band_column",
        "join_inner": "join_inner",
        "join_three_sources": "join_three_sources",
        "project_qualified": "project_qualified",
        "unmatched_keys": "unmatched_keys",
        "key_variants": "key_variants",
        "conflicting_duplicates": "conflicting_duplicates",
        "multi_project_employees": "multi_project_keys",
        "validation_report": "validation_report",
        "scan_csv": "employee_records",
        "malformed_csv_lines": "malformed_lines",
        "conform_schema": "conform_documents",
        "malformed_documents": "malformed_documents",
        "scan_catalog_table": "employee_file",
        "write_csv": "review_rows",
        "write_json": "review_rows",
        "inject_dirty_rows": "employees_with_dirty_rows",
        "department_spelling_variants": "department_spelling_variants",
        "salary_text_repairs": "salary_text_repairs",
        "late_loaded_reviews": "late_loaded_reviews",
        "review_date_formats": "review_date_formats",
        "create_database": "source_table_counts",
        "hours_lost_by_collapse": "hours_lost_by_collapse",
        "review_coverage_by_department": "review_coverage_by_department",
        "rating_spellings": "rating_spellings",
        "unreviewed_staff_stream": "unreviewed_staff",
        "payroll_bridge": "payroll_bridge",
    }
    out = {q: compose(name) for q, name in same.items()}
    out["employee_mart_with_new_files"] = mart_with_new_files_sql()
    out["new_files_changes"] = new_files_changes_sql()
    return out


def new_files_changes_sql() -> str:
    """Changes by e-mail between the table built from the base sources and the
    table built from sources extended by new files and documents."""
    cols = [
        "nombre", "puesto", "sueldo", "antiguedad", "proyecto", "horas_trabajadas", "rol", "rendimiento",
        "feedback_ultimo_mes", "fecha_ultima_evaluacion", "nivel_rendimiento", "categoria_sueldo", "departamento",
    ]
    differing = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in cols)
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in cols)
    return (
        f"WITH old AS (\n{compose('employee_mart')}\n),\nnew AS (\n{mart_with_new_files_sql()}\n)\n"
        "SELECT coalesce(o.email, n.email) AS email,\n"
        "  CASE WHEN o.email IS NULL THEN 'alta' WHEN n.email IS NULL THEN 'baja' ELSE 'modificado' END AS cambio,\n"
        f"  CASE WHEN o.email IS NOT NULL AND n.email IS NOT NULL THEN list_filter([{differing}], lambda x: x IS NOT NULL) END AS columnas\n"
        "FROM old o FULL OUTER JOIN new n ON o.email = n.email\n"
        f"WHERE o.email IS NULL OR n.email IS NULL OR NOT ({same})"
    )
