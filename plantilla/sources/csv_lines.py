"""Parsing raw lines of employee CSV files into records, with a quarantine.

Input is one row per line: ``archivo`` (the file), ``linea`` (1-based line
number) and ``texto`` (the line without its LF). Every line is parsed on its
own with built-in string functions, so files of any size parallelise across
tasks with no shuffle.

Rules: one trailing CR is removed, and a leading byte-order mark on line 1.
Empty lines and header lines are skipped. A line splits on commas; a field
wholly enclosed in double quotes may contain commas, and a doubled quote in it
stands for one quote. A field not wholly enclosed is taken as written. An
empty unquoted field is NULL. Lines that do not give exactly six fields are
malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_CSV_HEADER

# One field, preceded by its comma (a comma is prepended to the line): a
# wholly quoted field (quotes doubled inside) that ends at a comma or the end
# of the line, or else any run of non-comma characters. The runs between quotes
# never give back what they took, so that fields of any length need no stack.
_FIELD = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*)'
# A field that is wholly quoted, capturing what lies between the quotes.
_QUOTED = r'^"((?:[^"]|"")*+)"\z'

_FIELDS = "__fields"
_LINE = "__line"


def clean_line(texto: Column, linea: Column) -> Column:
    """The line with one trailing CR removed, and a byte-order mark on line 1."""
    no_cr = F.regexp_replace(texto, r"\r\z", "")
    return F.when(linea == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """The line's fields under the quoting rule, unquoted; empty unquoted is NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    def value(x: Column) -> Column:
        inner = F.regexp_extract(x, _QUOTED, 1)
        return (
            F.when(x.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"')))
            .when(x == "", F.lit(None).cast("string"))
            .otherwise(x)
        )

    return F.transform(raw, value)


def _tokenize(lines: DataFrame) -> DataFrame:
    line = clean_line(F.col("texto"), F.col("linea"))
    return (
        lines.withColumn(_LINE, line)
        .where((F.col(_LINE) != "") & (F.col(_LINE) != EMPLOYEE_CSV_HEADER))
        .withColumn(_FIELDS, split_fields(F.col(_LINE)))
    )


def parse_employee_lines(lines: DataFrame) -> DataFrame:
    """Employee records: archivo, linea and the six employee fields as text."""
    tok = _tokenize(lines).where(F.size(_FIELDS) == len(EMPLOYEE_COLUMNS))
    return tok.select(
        "archivo",
        "linea",
        *[F.col(_FIELDS)[i].alias(name) for i, name in enumerate(EMPLOYEE_COLUMNS)],
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: lines that do not split into six fields, stored text unchanged."""
    tok = _tokenize(lines).where(F.size(_FIELDS) != len(EMPLOYEE_COLUMNS))
    return tok.select("archivo", "linea", "texto", F.size(_FIELDS).cast("int").alias("n_fields"))
