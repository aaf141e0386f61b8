"""Row keys for joins between documents and what was found in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Internal key columns: the id (a null id has its own value) and a check value of the text,
#: so that rows which share an id but not a text stay apart.
KEY = ["_row_id", "_row_text"]


def row_key(id_col: str, text_col: str) -> list[Column]:
    return [
        F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("\0null")).alias(KEY[0])
        if id_col != "doc_id"
        else F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias(KEY[0]),
        F.hash(F.col(f"`{text_col}`")).alias(KEY[1]),
    ]


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text of each document, with their key."""
    return docs.select(*row_key(id_col, text_col), F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"))
