"""Reading JSON array files of any size with many tasks.

A task parses small files whole, so their text is read once and never shuffled.

A large file that holds one array can be cut into pieces at every ``}``, and Spark reads
the pieces of one file with many tasks. Whether such a ``}`` ends an element depends
on what comes before it: it may stand in a string or close an inner object. Each file
block therefore reports how it changes both states, and running totals over
the blocks of a file, one small row each, tell every block the state in which it starts.
No task holds more than one block and the elements that it puts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLOCK = ["file", "block"]
_STRING = r'"[^"]*+("|$)'

#: Files up to this many bytes are parsed whole.
SMALL_FILE = 16 << 20


def _pieces(spark: SparkSession, path: str, small_file: int) -> DataFrame:
    """The text between any two ``}`` of the large files, with its place and whether it holds an odd number of quotes.

    Escapes are blanked out for the count. None is ever cut, since ``\\}`` isn't valid JSON.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "}").text(path).where(F.col("_metadata.file_size") > small_file)
    placed = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("text"),
    )
    bare = F.regexp_replace("text", r"\\.", "")
    quotes = F.length(bare) - F.length(F.replace(bare, F.lit('"'), F.lit("")))
    return placed.withColumn("odd", quotes % 2)


def _before(column: str, keys: list[str], order: str) -> Column:
    """The sum of a column over all earlier rows with the same keys."""
    rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(rows), F.lit(0))


def _nesting(in_string: Column) -> Column:
    """How a piece and the ``}`` behind it change the depth, if it starts in a string or not."""
    escaped = F.regexp_replace("text", r"\\.", "")
    code = F.regexp_replace(F.concat(F.when(in_string, '"').otherwise(""), escaped), _STRING, "")
    opened = F.length(code) - F.length(F.translate(code, "[{", ""))
    closed = F.length(code) - F.length(F.translate(code, "]", ""))
    ends_in_string = in_string != (F.col("odd") == 1)
    return opened - closed - F.when(ends_in_string, 0).otherwise(1)


def _small_file_elements(spark: SparkSession, path: str, small_file: int) -> DataFrame:
    """The elements of files that are parsed whole."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    text = raw.where((F.col("_metadata.file_size") <= small_file) & (F.col("value") != "")).select(F.regexp_replace("value", r"^[\s\x{FEFF}]+|\s+$", "").alias("text"))
    # the parser stops behind the first value; as an element of an outer array, any text after it shows
    alone = F.from_json(F.concat(F.lit("["), "text", F.lit(",0]")), T.ArrayType(T.StringType()))
    one_array = F.startswith("text", F.lit("[")) & F.endswith("text", F.lit("]")) & F.coalesce(F.size(alone) == 2, F.lit(False))
    elements = F.from_json("text", T.ArrayType(T.StringType()), {"mode": "FAILFAST"})
    return text.select(F.explode(F.when(one_array, elements).otherwise(_broken("array<string>"))).alias("documento"))


def read_array_elements(spark: SparkSession, path: str, small_file: int = SMALL_FILE) -> DataFrame:
    """Every element of the JSON arrays in files below ``path``, as text in the column ``documento``.

    Each file holds one array, on one line or many. Inner objects and lists may be
    nested to any depth. Strings lose their quotes; null elements are null. An empty array has no
    elements. A file that holds anything else, or is cut off, fails the read.
    """
    return _small_file_elements(spark, path, small_file).unionByName(_large_file_elements(spark, path, small_file))


def _large_file_elements(spark: SparkSession, path: str, small_file: int) -> DataFrame:
    pieces = _pieces(spark, path, small_file).withColumn("inner", _before("odd", _BLOCK, "at") % 2 == 1)
    # a block doesn't know yet whether it starts in a string, so it reports both cases
    either = pieces.withColumn("if_out", _nesting(F.col("inner"))).withColumn("if_in", _nesting(~F.col("inner")))
    blocks = either.groupBy(*_BLOCK).agg(*[F.sum(c).alias(c) for c in ("odd", "if_out", "if_in")])
    blocks = blocks.withColumn("starts_in", _before("odd", ["file"], "block") % 2 == 1)
    blocks = blocks.withColumn("change", F.when(F.col("starts_in"), F.col("if_in")).otherwise(F.col("if_out")))
    # a complete file ends outside the array, and its last piece has no brace behind it
    complete = F.sum("change").over(Window.partitionBy("file")) == -1
    depth_before = F.when(complete, _before("change", ["file"], "block")).otherwise(_broken("long"))
    starts = blocks.select(*_BLOCK, "starts_in", depth_before.alias("depth_before"))

    known = either.join(starts, _BLOCK)
    known = known.withColumn("change", F.when(F.col("starts_in"), F.col("if_in")).otherwise(F.col("if_out")))
    known = known.withColumn("brace", (F.col("inner") != F.col("starts_in")) == (F.col("odd") == 1))
    depth = F.col("depth_before") + _before("change", _BLOCK, "at") + F.col("change")
    known = known.withColumn("ends", (F.col("brace") & (depth == 1)).cast("int"))
    known = known.withColumn("ended", _before("ends", _BLOCK, "at"))

    counts = known.groupBy(*_BLOCK).agg(F.sum("ends").alias("ends"))
    earlier = counts.select(*_BLOCK, _before("ends", ["file"], "block").alias("ended_before"))
    numbered = known.join(earlier, _BLOCK).withColumn("number", F.col("ended_before") + F.col("ended"))

    # what stands up to the end of an element: the comma or bracket before it, and the element
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "text")))
    groups = numbered.groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "}").alias("text"), F.max("ends").alias("whole"))
    return groups.select(F.explode(_elements(F.col("text"), F.col("number") == 0, F.col("whole") == 1)).alias("documento"))


def _elements(text: Column, first: Column, whole: Column) -> Column:
    """The elements in one section of an array: up to the end of an object, or the rest of the file."""
    opening = F.when(first, F.lit("[")).otherwise(F.lit(","))
    trimmed = F.regexp_replace(text, r"^[\s\x{FEFF}]+", "")
    rest = F.regexp_replace(trimmed, r"\s+$", "")
    array = F.when(whole, F.concat(F.lit("["), F.substr(trimmed, F.lit(2)), F.lit("}]"))).otherwise(F.concat(F.lit("["), F.substr(rest, F.lit(2))))
    end_only = ~whole & ~first & (rest == "]")
    valid = F.startswith(trimmed, opening) & (whole | F.endswith(rest, F.lit("]")))
    parsed = F.from_json(array, T.ArrayType(T.StringType()), {"mode": "FAILFAST"})
    # only the whole array may be empty, not what follows a comma
    valid = valid & (first | (F.size(parsed) > 0))
    return F.when(end_only, F.array().cast("array<string>")).when(valid, parsed).otherwise(_broken("array<string>"))


def _broken(kind: str) -> Column:
    return F.raise_error(F.lit("a file doesn't hold exactly one JSON array")).cast(kind)
