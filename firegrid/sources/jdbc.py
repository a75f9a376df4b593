"""Relational sink and source for the fact table over JDBC.

Connection details and credentials come from the caller; nothing is stored
here.  Reads can be split over a numeric column so that many tasks read in
parallel instead of one connection pulling the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", options: dict | None = None) -> None:
    """Write a DataFrame to a JDBC table in ``overwrite`` or ``append`` mode."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a JDBC table, split over ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()
