"""Writers for job outputs.  Writes replace earlier output at the same path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, compression: str = "gzip",
                  single_file: bool = False) -> None:
    """Write ``df`` as Parquet, replacing what is at ``path``.

    ``single_file`` funnels every row through one task and is only meant for
    small outputs handed to single-machine consumers.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header row, replacing what is at ``path``."""
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with its declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
