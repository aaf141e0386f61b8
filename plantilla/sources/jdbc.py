"""Relational sources read through Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
    fetch_size: int = 10000,
    **options: str,
) -> DataFrame:
    """Read a whole relational table.

    One connection reads everything unless the table is split: either by a
    numeric ``partition_column`` with bounds and ``num_partitions``, or by a
    list of disjoint ``predicates`` (one task each) that together cover every
    row. Large tables should always be split.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    if driver:
        reader = reader.option("driver", driver)
    reader = reader.options(**options)
    if predicates:
        props = {k: v for k, v in [("driver", driver)] if v}
        props["fetchsize"] = str(fetch_size)
        props.update(options)
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    reader = reader.option("dbtable", table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
