"""Reading query results from an external analytics database over JDBC.

The database runs the caller's SQL; Spark reads the result.  Given a numeric
or date column of the result and its bounds, the read is split into
``num_partitions`` range queries that executors run in parallel, so a large
extract does not funnel through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    sql: str,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """The result of ``sql`` as a DataFrame.  Connection settings such as
    ``user``, ``password`` and ``driver`` come from the caller in ``options``;
    none are stored here."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in options.items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", sql).load()
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (
        reader.option("dbtable", f"({sql}) extract")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )
