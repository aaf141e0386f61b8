"""Run the employee job from the command line.

    spark-submit --py-files plantilla.zip plantilla/__main__.py \\
        --employees table:empresa_db.empleados \\
        --assignments jdbc:proyectos_empleados --jdbc-url jdbc:postgresql://db/rrhh --jdbc-driver org.postgresql.Driver \\
        --reviews documents:/landing/evaluaciones --documents-format json \\
        --output hdfs:///analitica/empleados_final

Each source is ``kind:location`` with kind one of parquet, table, jdbc,
documents, csv or json. A document store takes its connection, database and
collection as options of its connector, with nothing after ``documents:``:

    --reviews documents: --documents-format mongodb --documents-option connection.uri=mongodb://db \\
        --documents-option database=rrhh --documents-option collection=evaluaciones

``--jdbc-option`` does the same for the database. It also splits a large table
over tasks, by the arguments of ``read_jdbc``: ``partition_column``,
``lower_bound``, ``upper_bound`` and ``num_partitions``. ``--column`` names a
column that a source calls otherwise: ``--column antiguedad=antigüedad``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from plantilla.plans.employee_mart import MartConfig, MartRules, run_employee_mart
from plantilla.sources.tables import SourceSpec


def _pairs(texts: list[str]) -> dict[str, str]:
    return dict(text.split("=", 1) for text in texts)


def _spec(text: str, args: argparse.Namespace) -> SourceSpec:
    kind, _, location = text.partition(":")
    options: dict = {}
    if kind == "jdbc":
        options = {"url": args.jdbc_url, **_pairs(args.jdbc_option)}
        if args.jdbc_driver:
            options["driver"] = args.jdbc_driver
    elif kind == "documents":
        options = {"format": args.documents_format, **_pairs(args.documents_option)}
    return SourceSpec(kind, location, options, _pairs(args.column))


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="plantilla", description="Build and publish the employee analytics table.")
    p.add_argument("--employees", required=True)
    p.add_argument("--assignments", required=True)
    p.add_argument("--reviews", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--table", default="empresa_db.empleados_final")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-driver")
    p.add_argument("--jdbc-option", action="append", default=[], metavar="NAME=VALUE")
    p.add_argument("--documents-format", default="json")
    p.add_argument("--documents-option", action="append", default=[], metavar="NAME=VALUE")
    p.add_argument("--column", action="append", default=[], metavar="NAME=SOURCE_NAME")
    p.add_argument("--drop-rating", action="store_true")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("plantilla-employee-mart").getOrCreate()
    cfg = MartConfig(
        employees=_spec(args.employees, args),
        assignments=_spec(args.assignments, args),
        reviews=_spec(args.reviews, args),
        output_path=args.output,
        table=args.table,
        rules=MartRules(drop_rating=args.drop_rating),
    )
    run_employee_mart(spark, cfg)


if __name__ == "__main__":
    main()
