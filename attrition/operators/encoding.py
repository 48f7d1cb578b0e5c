"""Indicator encodings learned from one table and used on others.

An encoding is a table with a row per indicator: its position, the column and
value that it stands for, and its name.  Saved as Parquet, it gives any later data the
columns that a model was trained on, whatever values that data has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.operators.encode import discovered_levels


def learn_encoding(df: DataFrame, columns: Sequence[str], separator: str = "_") -> DataFrame:
    """(position, column, value, name): the sorted distinct non-null values of each column in turn, as written."""
    found = [(column, str(value)) for column in columns for value in discovered_levels(df, column)]
    rows = [(i, column, value, f"{column}{separator}{value}") for i, (column, value) in enumerate(found)]
    return df.sparkSession.createDataFrame(rows, "position int, column string, value string, name string").coalesce(1)


def indicators(encoding: DataFrame, values: Mapping[str, Column]) -> Column:
    """An array with 1 for each indicator of ``encoding`` whose value the row has, else 0.

    ``values`` gives the row's value for each encoded column.  Unknown and null values get zeros.
    """
    def found(known: Column, value: Column) -> Column:
        return F.transform(known, lambda v: F.when(v == value, 1.0).otherwise(0.0))

    columns = encoding.groupBy("column").agg(F.min("position").alias("first"), F.sort_array(F.collect_list(F.struct("position", "value"))).alias("known"))
    parts = [found(F.array(*[F.lit(x.value) for x in row.known]), values[row.column].cast("string")) for row in columns.orderBy("first").collect()]
    return F.concat(*parts) if parts else F.array().cast("array<double>")
