"""Per-user usage aggregates from call-detail records.

All of them aggregate before any join: the partial (map-side) aggregation
collapses a hot account's calls before the shuffle, so a trunk line with a
tenth of all rows costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.operators.encode import discovered_levels, distinct_names
from attrition.spec import CALL_TYPES


def usage_pivot(calls: DataFrame, call_types: Sequence[str] = CALL_TYPES, key: str = "User_id",
                type_col: str = "Call_type", duration: str = "Duration",
                restrict: bool = False) -> DataFrame:
    """Per user, ``<type>_Mins`` (sum of durations) and ``<type>_Calls`` (non-null durations).

    Types match exactly.  A user without rows of a type gets null in both of
    its columns; one whose rows of that type all lack a duration gets null and
    0; a NaN duration makes the sum NaN.  Written as conditional aggregates,
    which is one shuffle instead of the two of ``pivot``.  ``restrict`` drops
    calls of other types before aggregating, which only callers that fill
    missing users afterwards may ask for.
    """
    src = calls.select(key, type_col, duration)
    if restrict:
        src = src.where(F.col(type_col).isin(list(call_types)))
    names = iter(distinct_names([f"{t}_{what}" for t in call_types for what in ("Mins", "Calls")], [key]))
    aggs = []
    for t in call_types:
        is_t = F.col(type_col) == F.lit(t)
        rows_t = F.count(F.when(is_t, F.lit(1)))
        aggs.append(F.sum(F.when(is_t, F.col(duration))).alias(next(names)))
        aggs.append(F.when(rows_t > 0, F.count(F.when(is_t, F.col(duration))))
                    .alias(next(names)))
    return src.groupBy(key).agg(*aggs)


def usage_by_type(calls: DataFrame, key: str = "User_id", type_col: str = "Call_type",
                  duration: str = "Duration") -> DataFrame:
    """Long form: ``Mins`` and ``Calls`` per (type as written, user), skipping null and NaN durations."""
    d = F.col(duration)
    valid = F.when(~F.isnan(d), d)
    return (calls.where(F.col(type_col).isNotNull())
            .groupBy(type_col, key)
            .agg(F.coalesce(F.sum(valid), F.lit(0.0)).alias("Mins"),
                 F.count(valid).alias("Calls")))


def usage_pivot_discovered(calls: DataFrame, key: str = "User_id", type_col: str = "Call_type",
                           duration: str = "Duration") -> DataFrame:
    """Long-to-wide usage over the call types found in the data (as written), not a fixed list.

    Types that differ only in case get columns told apart by a suffix.  With
    very many types, ``usage_by_type`` gives the same figures in long form.
    """
    types = discovered_levels(calls, type_col)
    return usage_pivot(calls, types, key, type_col, duration)
