"""A distributed generator of key-consistent sample sources.

Employees, project assignments and reviews are generated from
``spark.range``: every value is a pure function of (seed, column, row id),
drawn from an MD5 hash, so the output is the same at any partitioning and
any number of rows generates in parallel. Dates are relative to an explicit
``as_of`` date, not to the day the job runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions import is_not_blank
from plantilla.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_TEXT
from plantilla.sinks.files import append_csv, write_csv, write_json
from plantilla.sources.files import read_csv
from plantilla.sources.tables import read_table

# Departments, roles and rating levels are those that the HR tables use; the rest is invented here.
DEPARTMENT_TITLES = {
    "Ventas": ["Gestora de Cuentas", "Delegado de Zona", "Técnica de Preventa", "Asesor de Tienda"],
    "IT": ["Ingeniera de Datos", "Administrador de Sistemas", "Analista de Seguridad"],
    "RRHH": ["Especialista en Selección", "Gestor de Nóminas", "Mediadora Laboral"],
    "Marketing": ["Redactora", "Planificador de Medios", "Diseñadora de Marca"],
    "Finanzas": ["Auditora Interna", "Tesorero", "Técnico de Facturación"],
    "Operaciones": ["Encargada de Almacén", "Planificador de Rutas", "Inspectora de Calidad"],
}
PROJECTS = ["Faro", "Olivar", "Marea", "Puente", "Cantera", "Molino", "Brújula"]
ROLES = ["Desarrollador", "Analista", "Líder técnico", "Consultor", "Soporte"]
RATINGS = ["Bajo", "Medio", "Alto", "Muy Alto"]
FEEDBACK = ["Por debajo de lo pactado", "Según lo pactado", "Por encima de lo pactado"]
SALARY = (18500, 91000)
TENURE = (0, 27)
HOURS = (12, 236)
REVIEW_DAYS_AGO = (1, 180)

# Our own name and sentence vocabularies for Spanish-looking sample text.
GIVEN_NAMES = ["Lucía", "Hugo", "Martina", "Mateo", "Sofía", "Leo", "Valeria", "Pablo", "Irene", "Álvaro",
               "Carmen", "Daniel", "Noa", "Adrián", "Elena", "Jorge", "Paula", "Óscar", "Nuria", "Raúl"]
SURNAMES = ["García", "Fernández", "López", "Martínez", "Sánchez", "Pérez", "Gómez", "Ruiz", "Díaz", "Moreno",
            "Muñoz", "Álvarez", "Romero", "Navarro", "Torres", "Domínguez", "Gil", "Vázquez", "Serrano", "Ramos"]
SUBJECTS = ["El equipo", "La entrega", "El cliente", "La planificación", "El informe", "La revisión"]
VERBS = ["mejora", "avanza", "cumple", "supera", "necesita", "mantiene"]
OBJECTS = ["los plazos.", "la calidad.", "el objetivo.", "lo previsto.", "el ritmo.", "la coordinación."]


@dataclass(frozen=True)
class GeneratorConfig:
    employees: int = 100
    seed: int = 42
    as_of: dt.date = dt.date(2026, 3, 15)
    domain: str = "empresa.example"
    partitions: int | None = None
    dirty_rows: bool = True
    vocab: dict = field(default_factory=lambda: dict(DEPARTMENT_TITLES))


def _draw(seed: int, column: str) -> Column:
    """A uniform 32-bit draw for (seed, column, row id)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(column), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def _int_between(seed: int, column: str, lo: int, hi: int) -> Column:
    return (F.lit(lo) + F.pmod(_draw(seed, column), F.lit(hi - lo + 1))).cast("int")


def _choice(seed: int, column: str, values: list[str]) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(_draw(seed, column), F.lit(len(values))) + 1).cast("int"))


def generate_keys(spark: SparkSession, cfg: GeneratorConfig) -> DataFrame:
    """Unique e-mail keys numbered 1..n, shared by all three sources."""
    ids = spark.range(1, cfg.employees + 1, numPartitions=cfg.partitions)
    return ids.select("id", F.format_string(f"p%07d.muestra@{cfg.domain}", F.col("id")).alias("email"))


def generate_employees(keys: DataFrame, cfg: GeneratorConfig) -> DataFrame:
    depts = list(cfg.vocab)
    titles = F.create_map(*[x for d in depts for x in (F.lit(d), F.array(*[F.lit(t) for t in cfg.vocab[d]]))])
    dept = _choice(cfg.seed, "departamento", depts)
    title_list = titles[dept]
    title = F.element_at(title_list, (F.pmod(_draw(cfg.seed, "puesto"), F.size(title_list)) + 1).cast("int"))
    name = F.concat_ws(
        " ",
        _choice(cfg.seed, "nombre", GIVEN_NAMES),
        _choice(cfg.seed, "apellido1", SURNAMES),
        _choice(cfg.seed, "apellido2", SURNAMES),
    )
    return keys.select(
        "id",
        name.alias("nombre"),
        "email",
        dept.alias("departamento"),
        title.alias("puesto"),
        _int_between(cfg.seed, "sueldo", *SALARY).cast("string").alias("sueldo"),
        _int_between(cfg.seed, "antiguedad", *TENURE).cast("string").alias("antiguedad"),
    )


def generate_assignments(keys: DataFrame, cfg: GeneratorConfig) -> DataFrame:
    return keys.select(
        "email",
        _choice(cfg.seed, "proyecto", PROJECTS).alias("proyecto"),
        _int_between(cfg.seed, "horas_trabajadas", *HOURS).alias("horas_trabajadas"),
        _choice(cfg.seed, "rol", ROLES).alias("rol"),
    )


def generate_reviews(keys: DataFrame, cfg: GeneratorConfig) -> DataFrame:
    sentence = F.concat_ws(
        " ", _choice(cfg.seed, "sujeto", SUBJECTS), _choice(cfg.seed, "verbo", VERBS), _choice(cfg.seed, "objeto", OBJECTS)
    )
    days = _int_between(cfg.seed, "fecha", *REVIEW_DAYS_AGO)
    review_day = F.date_sub(F.lit(cfg.as_of), days)
    date = F.date_format(review_day, "yyyy-MM-dd")
    # Ids start with the load time in Unix seconds (8 hex digits): loaded up to
    # three days after the review, counted in whole UTC days from the epoch.
    epoch_day = F.datediff(review_day, F.lit(dt.date(1970, 1, 1))).cast("bigint")
    loaded = epoch_day * 86400 + _int_between(cfg.seed, "carga", 0, 3 * 86400 - 1)
    return keys.select(
        F.lower(F.format_string("%08x%016x", loaded, F.xxhash64("id"))).alias("_id"),
        "email",
        _choice(cfg.seed, "rendimiento", RATINGS).alias("rendimiento"),
        F.concat(_choice(cfg.seed, "feedback", FEEDBACK), F.lit(". "), sentence).alias("feedback_ultimo_mes"),
        date.alias("fecha_ultima_evaluacion"),
    )


def dirty_rows(employees: DataFrame) -> DataFrame:
    """Two rows that test cleaning: the least key again with other values, and a key without assignments or salary."""
    least = employees.where(is_not_blank("email")).agg(F.min("email").alias("email"))
    rows = F.array(
        _row("Segunda Alta", F.col("email"), "Operaciones", "Inspectora de Calidad", "48250", "11"),
        _row(None, F.concat(F.lit("sin.datos+"), F.col("email")), "Finanzas", None, "N/D", "-1"),
    )
    return least.where("email IS NOT NULL").select(F.inline(rows))


def _row(name: str | None, email: Column, department: str, title: str | None, salary: str, tenure: str) -> Column:
    values = [F.lit(name), email, F.lit(department), F.lit(title), F.lit(salary), F.lit(tenure)]
    return F.struct(*[v.cast("string").alias(c) for v, c in zip(values, EMPLOYEE_COLUMNS, strict=True)])


@dataclass(frozen=True)
class GeneratedPaths:
    employees_csv: str
    assignments_csv: str
    reviews_json: str


def generate_dataset(spark: SparkSession, cfg: GeneratorConfig, out: GeneratedPaths, keys: DataFrame | None = None) -> None:
    """Generate all three sources, for new keys or given ones, and write them: two CSV datasets and JSON documents."""
    keys = generate_keys(spark, cfg) if keys is None else keys
    emp = generate_employees(keys, cfg)
    write_csv(emp.select(*EMPLOYEE_COLUMNS), out.employees_csv, EMPLOYEE_COLUMNS)
    if cfg.dirty_rows:
        append_csv(dirty_rows(emp), out.employees_csv, EMPLOYEE_COLUMNS)
    write_csv(generate_assignments(keys, cfg), out.assignments_csv)
    write_json(generate_reviews(keys, cfg), out.reviews_json)


def keys_for_staff(spark: SparkSession, source_dir: str, cfg: GeneratorConfig) -> DataFrame:
    """A new key for each person in the given employee file, the same in every run.

    ``id`` is the person's own key, which the generated values are drawn by. Nothing
    of it can be read from the new one: that has 80 bits of its MD5 hash, so that
    no two are equal among billions.
    """
    people = read_table(spark, source_dir, "empleados", EMPLOYEE_TEXT).where(is_not_blank("email")).select(F.col("email").alias("id")).distinct()
    number = F.substring(F.md5(F.concat_ws(":", F.lit(str(cfg.seed)), "id")), 1, 20)
    return people.select("id", F.concat(F.lit("p"), number, F.lit(f".muestra@{cfg.domain}")).alias("email"))


def gen_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate all three sources for as many people as the given employee file has.

    Returns the generated employee CSV dataset read back.
    """
    from plantilla.workspace import run_dir

    root = run_dir(spark, "generated")
    paths = GeneratedPaths(f"{root}/empleados", f"{root}/proyectos_empleados", f"{root}/evaluaciones")
    cfg = GeneratorConfig()
    generate_dataset(spark, cfg, paths, keys_for_staff(spark, source_dir, cfg))
    return read_csv(spark, paths.employees_csv, EMPLOYEE_TEXT)


def gen_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The generated key of every person in the employee file, beside the person's own."""
    return keys_for_staff(spark, source_dir, GeneratorConfig()).select("email", F.col("id").alias("email_original"))


def gen_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated person names, one for each key."""
    return generate_employees(keys_for_staff(spark, source_dir, GeneratorConfig()), GeneratorConfig()).select("email", "nombre")


def gen_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    return generate_employees(keys_for_staff(spark, source_dir, GeneratorConfig()), GeneratorConfig()).select(*EMPLOYEE_COLUMNS)


def gen_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    return generate_assignments(keys_for_staff(spark, source_dir, GeneratorConfig()), GeneratorConfig())


def gen_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return generate_reviews(keys_for_staff(spark, source_dir, GeneratorConfig()), GeneratorConfig())


def inject_dirty_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The given employee file plus a conflicting duplicate of its least key and an incomplete row under an unmatched key."""
    emp = read_table(spark, source_dir, "empleados", EMPLOYEE_TEXT)
    return emp.unionByName(dirty_rows(emp))
