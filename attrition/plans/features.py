"""Raw tables to one row per subscriber record, then to the 68-column feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.operators.encode import encode_flags, fill_missing, indicator, select_features
from attrition.operators.usage import usage_pivot
from attrition.spec import SUBSCRIBER_SPEC, FeatureSpec


def preprocess_subscribers(subscribers: DataFrame, calls: DataFrame,
                           spec: FeatureSpec = SUBSCRIBER_SPEC) -> DataFrame:
    """One row per subscriber record: 0/1 flags and label, minutes and calls per listed call type.

    Repeated records and repeated keys stay as they are.  Calls are aggregated
    per user before the left join (calls of unlisted types are dropped first,
    which the join and fill make invisible), then every numeric null or NaN
    becomes 0 while text stays null.
    """
    subs = encode_flags(subscribers, spec.yes_no_columns, spec.yes_value)
    usage = usage_pivot(calls, spec.call_types, spec.key, spec.call_type_column,
                        spec.duration_column, restrict=True)
    joined = subs.join(usage, on=spec.key, how="left")
    ordered = joined.select(*subscribers.columns, *spec.usage_columns)
    return fill_missing(ordered, 0)


def build_feature_table(preprocessed: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC,
                        extra: list[str] | None = None) -> DataFrame:
    """The model inputs in model order, then the label and key: 68 columns.

    Area-code and state indicators come from exact comparisons in one
    projection; an unknown or null value gives all zeros.  ``extra`` columns
    of the preprocessed rows are carried after the key.
    """
    sep = spec.indicator_separator
    areas = [indicator(spec.area_column, a, f"{spec.area_column}{sep}{a}") for a in spec.area_codes]
    states = [indicator(spec.state_column, s, f"{spec.state_column}{sep}{s}") for s in spec.states]
    wide = preprocessed.select(*[F.col(c) for c in preprocessed.columns], *areas, *states)
    return select_features(wide, spec, [spec.label, spec.key, *(extra or [])])


def feature_table_schema(spec: FeatureSpec = SUBSCRIBER_SPEC) -> T.StructType:
    """Schema of the feature table, for reading it back from CSV."""
    fields = []
    for c in spec.flags:
        fields.append(T.StructField(c, T.IntegerType()))
    for c in spec.counts:
        fields.append(T.StructField(c, T.LongType()))
    for c in spec.usage_columns:
        fields.append(T.StructField(c, T.DoubleType() if c.endswith("_Mins") else T.LongType()))
    for c in spec.area_indicators + spec.state_indicators:
        fields.append(T.StructField(c, T.IntegerType()))
    fields.append(T.StructField(spec.label, T.IntegerType()))
    fields.append(T.StructField(spec.key, T.LongType()))
    return T.StructType(fields)
