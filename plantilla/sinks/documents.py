"""Loading rows into a document collection through any Spark data source."""

from __future__ import annotations

from pyspark.sql import DataFrame


def load_documents(df: DataFrame, location: str, fmt: str = "json", mode: str = "append", **options: str) -> None:
    """Write one document per row into a collection.

    ``fmt`` and ``options`` pick the data source: a document-store connector
    in production, JSON-lines files (one document per line, splittable,
    non-ASCII unescaped) by default.
    """
    df.write.format(fmt).mode(mode).options(**options).save(location)
