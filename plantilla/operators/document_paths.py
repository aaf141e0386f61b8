"""Which fields documents have, at any depth, and with what types.

Documents are parsed into Spark's VARIANT type, which keeps each value's own
type. All values of one document are listed within its row, so the documents are
read once, and only one row for each different path and type leaves it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.sources.documents import is_one_json_value
from plantilla.workspace import run_dir

_TYPES = {"OBJECT": "object", "ARRAY": "list", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}

_VALUES = "array<struct<path: string, value: variant>>"

# The values directly inside those of one depth.
_INSIDE = """flatten(transform(state.at, x -> concat(
    coalesce(transform(map_entries(try_cast(x.value AS map<string, variant>)), e -> struct(concat(x.path, '.', e.key) AS path, e.value AS value)), array()),
    coalesce(transform(try_cast(x.value AS array<variant>), e -> struct(concat(x.path, '[]') AS path, e AS value)), array()))))"""

# From depth to depth until there is nothing inside; there are no more depths than opening brackets.
_ALL_VALUES = f"""aggregate(
    sequence(0, regexp_count(documento, '[\\\\[{{]')),
    named_struct('at', CAST(array(struct('$' AS path, parsed AS value)) AS {_VALUES}), 'found', CAST(array() AS {_VALUES})),
    (state, _) -> CASE WHEN size(state.at) = 0 THEN state ELSE named_struct('at', {_INSIDE}, 'found', concat(state.found, state.at)) END,
    state -> concat(state.found, state.at))"""


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out a single time for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _path_and_type(x: Column) -> Column:
    name = F.regexp_extract(F.schema_of_variant(x["value"]), "^[A-Z]+", 0)
    kind = F.lit("number")
    for theirs, ours in _TYPES.items():
        kind = F.when(name == theirs, ours).otherwise(kind)
    return F.struct(x["path"].alias("path"), kind.alias("type"))


def _counted(values: Column) -> Column:
    """Each different element of a sorted array, with how often it occurs."""
    starts = F.filter(F.sequence(F.lit(0), F.size(values) - 1), lambda i: (i == 0) | (F.get(values, i) != F.get(values, i - 1)))

    def count(starts: Column) -> Column:
        return F.transform(
            starts, lambda at, i: F.struct(F.get(values, at)["path"].alias("path"), F.get(values, at)["type"].alias("type"), (F.coalesce(F.get(starts, i + 1), F.size(values)) - at).alias("n"))
        )

    return _once(starts, count)


def document_paths(docs: DataFrame, id_col: str = "_id", text_col: str = "documento") -> DataFrame:
    """List every path at which some document holds a value, for each type of value found there.

    ``path`` is ``$`` for the document itself, ``.name`` for a field and ``[]`` for
    any element of a list. ``n_values`` counts the values, ``documents`` the rows that
    hold one, and ``first_id`` and ``last_id`` are the least and greatest of their ids.
    Where an object repeats a name, its last value counts. Documents that
    aren't one valid JSON value are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").cast("string").alias("id"), F.col(f"`{text_col}`").alias("documento")).where(is_one_json_value(F.col("documento")))
    # objects with a repeated name only parse under this setting, which holds for this one job
    path, setting = run_dir(spark, "document-paths"), "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        values = texts.withColumn("parsed", F.try_parse_json("documento")).withColumn("values", F.expr(_ALL_VALUES))
        counted = _once(F.sort_array(F.transform("values", _path_and_type)), _counted)
        found = values.select("id", F.inline(counted)).groupBy("path", "type")
        found = found.agg(F.sum("n").alias("n_values"), F.count("*").alias("documents"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        found.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(found.schema).parquet(path)
