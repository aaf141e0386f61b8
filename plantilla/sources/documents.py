"""Review documents: conforming loose JSON to one text schema, with a quarantine.

Documents are parsed by Spark's JSON reader inside the JVM. Each wanted
top-level field is read as text: a JSON string gives its decoded value, any
other value (number, object, list) its compact JSON text, and a missing or
null field NULL. A document that is not exactly one valid JSON value is set
aside; one that is valid but not an object has no fields, so all are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantilla.schemas import REVIEW_COLUMNS
from plantilla.sources.json_arrays import read_array_elements

_FIELDS = [c for c in REVIEW_COLUMNS if c != "_id"]
_PARSED = "__doc"
_VALID = "__valid"

# Reading schema of one document: the four review fields as text.
_DOC_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in _FIELDS])
_STRICT = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def is_one_json_value(text: F.Column) -> F.Column:
    """True when the text is exactly one valid JSON value (never NULL).

    The parser stops after the first value and ignores what follows, so the
    text is checked as the only element of ``[text]`` and as the first one of
    ``[text,0]``: anything after the value, or no value at all, changes the
    number of elements of one of them.
    """

    def elements(end: str) -> F.Column:
        return F.size(F.from_json(F.concat(F.lit("["), text, F.lit(end)), T.ArrayType(T.StringType()), _STRICT))

    return F.coalesce((elements("]") == 1) & (elements(",0]") == 2), F.lit(False))


def _parse(docs: DataFrame, text_col: str) -> DataFrame:
    parsed = F.from_json(F.col(text_col), _DOC_SCHEMA, _STRICT)
    return docs.withColumn(_PARSED, parsed).withColumn(_VALID, is_one_json_value(F.col(text_col)))


def _is_valid() -> F.Column:
    return F.col(_VALID)


def conform_documents(docs: DataFrame, id_col: str = "_id", text_col: str = "documento") -> DataFrame:
    """One five-column text row per valid document, ``_id`` taken from the table."""
    p = _parse(docs, text_col)
    return p.where(_is_valid()).select(
        F.col(id_col).alias("_id"), *[F.col(f"{_PARSED}.{c}").alias(c) for c in _FIELDS]
    )


def malformed_documents(docs: DataFrame, id_col: str = "_id", text_col: str = "documento") -> DataFrame:
    """Quarantine: documents that are not valid JSON, unchanged."""
    p = _parse(docs, text_col)
    return p.where(~_is_valid()).select(F.col(id_col).alias("_id"), F.col(text_col).alias("documento"))


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one top-level JSON array of review documents.

    Many tasks share a large file, and its elements follow exactly the rules of
    :func:`conform_documents`; the id is taken from the element's ``_id.$oid``.
    A file that is not a JSON array fails the read rather than losing elements.
    """
    elements = read_array_elements(spark, path)
    with_id = elements.select(F.get_json_object("documento", "$._id.$oid").alias("_id"), "documento")
    return conform_documents(with_id)


def read_collection(spark: SparkSession, path: str, fmt: str = "json", **options: str) -> DataFrame:
    """Read a whole document collection, inferring its schema from the documents.

    ``fmt`` and ``options`` select any Spark data source (a document-store
    connector in production, JSON files offline). Inference costs one pass over
    the documents; pass ``samplingRatio`` to bound it on large collections.
    """
    return spark.read.format(fmt).options(**options).load(path)


def read_review_collection(spark: SparkSession, path: str, fmt: str = "json", **options: str) -> DataFrame:
    """Read a review collection with the declared five-field text schema."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS])
    return spark.read.format(fmt).options(**options).schema(schema).load(path)
