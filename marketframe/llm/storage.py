"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.session import fresh_dir


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once under the shared folder and return a reader of it.

    Later steps then start from files, so a lost executor repeats its own step
    only, and a table used twice is computed once.  Rows that differ in the column ``by`` lie in
    files of their own, so a filter on it reads no others.
    """
    spark: SparkSession = df.sparkSession
    path = f"{fresh_dir(spark, name)}/table"
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
