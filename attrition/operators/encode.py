"""Encoders that turn raw subscriber columns into model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.functions import array_to_vector

from attrition.functions.columns import yes_flag
from attrition.spec import SUBSCRIBER_SPEC, FeatureSpec


def encode_flags(df: DataFrame, columns: Sequence[str], yes: str = "yes") -> DataFrame:
    """Replace each yes/no text column by 1 for the exact text ``yes`` and 0 otherwise."""
    return df.withColumns({c: yes_flag(c, yes) for c in columns})


def fill_missing(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace null and NaN in every numeric column by ``value``; text stays null."""
    return df.fillna(value)


def indicator(col: str, value, name: str) -> Column:
    return F.when(F.col(col) == F.lit(value), F.lit(1)).otherwise(F.lit(0)).alias(name)


def one_hot_fixed(df: DataFrame, column: str, values: Sequence, separator: str = "=",
                  keep: bool = True) -> DataFrame:
    """Add a 0/1 column ``<column><separator><value>`` per listed value.

    No level is dropped; an unlisted or null value gives all zeros.  The
    indicators are added in one projection.
    """
    cols = [indicator(column, v, f"{column}{separator}{v}") for v in values]
    base = [F.col(c) for c in df.columns if keep or c != column]
    return df.select(*base, *cols)


def discovered_levels(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values of ``column``.

    They become column names, which the driver holds anyway.  For large
    vocabularies use a long form such as ``usage.usage_by_type``.
    """
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()
    return [r[0] for r in rows]


def distinct_names(names: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """The names, made unique whatever their case, also against those in ``taken``.

    The first of several names that differ only in case stays as it is; later
    ones get a numbered suffix.
    """
    used = {n.lower() for n in taken}
    plain = {n.lower() for n in names}
    out = []
    for name in names:
        unique, i = name, 2
        while unique.lower() in used or (i > 2 and unique.lower() in plain):
            unique, i = f"{name}_{i}", i + 1
        used.add(unique.lower())
        out.append(unique)
    return out


def one_hot_discovered(df: DataFrame, columns: Sequence[str], separator: str = "_") -> DataFrame:
    """Replace each column by one 0/1 column per value found in the data, named ``<column>_<value>``.

    Values are compared as written and sorted; a null gives all zeros.  The
    vocabulary is discovered with one distinct aggregation per column.  Names
    that differ only in case are told apart by a suffix (``distinct_names``).
    """
    out = df
    for column in columns:
        levels = discovered_levels(out, column)
        kept = [c for c in out.columns if c != column]
        names = distinct_names([f"{column}{separator}{v}" for v in levels], kept)
        out = out.select(*[F.col(f"`{c}`") for c in kept], *[indicator(column, v, n) for v, n in zip(levels, names)])
    return out


def select_features(df: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC,
                    extra: Sequence[str] | None = None) -> DataFrame:
    """Project the model inputs in model order, then the label and key."""
    tail = list(extra) if extra is not None else [spec.label, spec.key]
    return df.select(*[F.col(f"`{c}`") for c in list(spec.feature_columns) + tail])


def filter_active(df: DataFrame, label: str = "Churn", active_value: int = 0,
                  drop_label: bool = True) -> DataFrame:
    """Keep the rows whose label equals ``active_value``, by default dropping the label."""
    out = df.where(F.col(label) == F.lit(active_value))
    return out.drop(label) if drop_label else out


def feature_array(spec: FeatureSpec = SUBSCRIBER_SPEC) -> Column:
    """The model inputs as an ``array<double>`` in model order."""
    return F.array(*[F.col(f"`{c}`").cast(T.DoubleType()) for c in spec.feature_columns])


def assemble_features(df: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC,
                      output: str = "features", as_vector: bool = False) -> DataFrame:
    """Pack the inputs into one positional column: ``array<double>`` or an MLlib vector."""
    arr = feature_array(spec)
    col = array_to_vector(arr) if as_vector else arr
    return df.select(F.col(spec.key), col.alias(output))


def threshold_label(df: DataFrame, prob: str = "Prob", threshold: float = 0.5,
                    output: str = "predicted") -> DataFrame:
    """Class 1 when the probability is strictly above ``threshold``; exactly the threshold is 0."""
    return df.withColumn(output, (F.col(prob) > F.lit(threshold)).cast("int"))
