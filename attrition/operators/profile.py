"""Profiling operators: value counts, vocabularies, rates, summaries and duration distributions.

Each is one or two aggregations with map-side partial aggregation, so a hot
value costs one partial row per task.  The distribution operators broadcast
their per-group statistics (one row per group); they are meant for group
columns with a bounded vocabulary, such as the listed call types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.operators.ordered import sums_above

from attrition.functions.columns import normal_density, ratio
from attrition.spec import CALL_TYPES



def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value as written, most frequent first, then by value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .orderBy(F.desc("count"), F.asc(column)))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-null values of ``column``, as written."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, key: str = "User_id", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key; ties ordered by the other columns, nulls first.

    Planned as a top-k (each task keeps its best ``n``), never a full sort.
    """
    order = [F.asc_nulls_first(key)] + [F.asc_nulls_first(c) for c in df.columns if c != key]
    return df.orderBy(*order).limit(n)


def segment_churn_counts(df: DataFrame, segment: str = "State", label: str = "Churn",
                         churned: str = "yes", keep_zero: bool = False) -> DataFrame:
    """Per segment value, ``Total`` rows and ``Left`` rows whose raw label is exactly ``churned``.

    Segments without a churner are dropped unless ``keep_zero``; a null
    segment has no row.  One scan instead of two counts joined.
    """
    out = (df.where(F.col(segment).isNotNull()).groupBy(segment)
           .agg(F.count(F.lit(1)).alias("Total"),
                F.count(F.when(F.col(label) == F.lit(churned), F.lit(1))).alias("Left")))
    return out if keep_zero else out.where(F.col("Left") > 0)


def churn_rate_by(df: DataFrame, columns: Sequence[str], label: str = "Churn") -> DataFrame:
    """Per combination of ``columns``: rows, rows with label 1, and their ratio."""
    return (df.groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.sum(F.col(label).cast("long")).alias("churned"))
            .withColumn("churn_rate", ratio(F.col("churned"), F.col("subscribers"))))


def mean_by(df: DataFrame, group: str, columns: Sequence[str], count_name: str = "subscribers",
            prefix: str = "avg_") -> DataFrame:
    """Per group value: row count and the mean of each column."""
    return (df.groupBy(group)
            .agg(F.count(F.lit(1)).alias(count_name),
                 *[F.avg(F.col(c)).alias(f"{prefix}{c}") for c in columns]))


def summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: n, mean, sample standard deviation, min and max as doubles.

    All statistics come from a single aggregation pass, then a ``stack``
    turns the wide row into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.avg(x).alias(f"__mean{i}"), F.stddev_samp(x).alias(f"__sd{i}"),
                 F.min(x).alias(f"__min{i}"), F.max(x).alias(f"__max{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', __mean{i}, __sd{i}, __min{i}, __max{i}" for i, c in enumerate(columns))
    stacked = wide.selectExpr(
        "__n AS n", f"stack({len(columns)}, {parts}) AS (feature, mean, stddev, min, max)")
    return stacked.select("feature", "n", "mean", "stddev", "min", "max")


def listed_durations(calls: DataFrame, call_types: Sequence[str] = CALL_TYPES,
                     type_col: str = "Call_type", duration: str = "Duration") -> DataFrame:
    """Durations of calls of the listed types, without null and NaN."""
    d = F.col(duration)
    return (calls.where(F.col(type_col).isin(list(call_types)) & d.isNotNull() & ~F.isnan(d))
            .select(F.col(type_col).alias(type_col), d.alias("x")))


def exact_quantiles_by_group(values: DataFrame, group: str, value: str, shares: Sequence[float]) -> DataFrame:
    """Per group: n, lo, hi and ``qs``, the exact quantiles with linear interpolation.

    Rows are first counted per distinct value; running totals of the counts
    then tell which values surround each quantile.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = sums_above(counts, [group], value, ["n"]).withColumn("before", F.col("n_total") - F.col("n_above") - F.col("n"))
    x, found = F.col(value), []
    for share in shares:
        at = share * (F.col("n_total") - 1)
        low = F.max(F.when(F.col("before") <= F.floor(at), x))
        high = F.max(F.when(F.col("before") <= F.ceil(at), x))
        found.append(low + F.max(at - F.floor(at)) * (high - low))
    return ranked.groupBy(group).agg(F.max("n_total").alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"), F.array(*found).alias("qs"))


def histogram_by_group(values: DataFrame, group: str, value: str = "x", max_bins: int = 50) -> DataFrame:
    """Density histogram per group with a Freedman-Diaconis bin count capped at ``max_bins``.

    Per group with n values in [lo, hi] and interquartile range r, the bin
    count is ceil((hi - lo) / (2 r n^(-1/3))), or ceil(sqrt(n)) when r is 0,
    at least 1 and at most ``max_bins``.  Bins are equal, closed on the left,
    the last also on the right; lo = hi gives one bin [lo - 0.5, lo + 0.5].
    Every bin appears, empty ones with count 0.
    """
    x = F.col(value)
    stats = exact_quantiles_by_group(values, group, value, (0.25, 0.75))
    r = F.col("qs")[1] - F.col("qs")[0]
    n = F.col("n").cast("double")
    fd = F.ceil((F.col("hi") - F.col("lo")) / (F.lit(2.0) * r * F.pow(n, F.lit(-1.0 / 3.0))))
    k = F.when(r > 0, F.least(F.lit(max_bins), fd)).otherwise(
        F.least(F.lit(max_bins), F.ceil(F.sqrt(n))))
    stats = stats.select(
        group, "n",
        F.when(F.col("hi") > F.col("lo"), F.col("lo")).otherwise(F.col("lo") - 0.5).alias("lo"),
        F.when(F.col("hi") > F.col("lo"), F.col("hi")).otherwise(F.col("hi") + 0.5).alias("hi"),
        F.when(F.col("hi") > F.col("lo"), F.greatest(F.lit(1), k.cast("int")))
        .otherwise(F.lit(1)).alias("k"))
    stats_b = F.broadcast(stats)
    width = (F.col("hi") - F.col("lo")) / F.col("k")
    binned = (values.join(stats_b, on=group)
              .select(group, F.least(F.col("k"), (F.floor((x - F.col("lo")) / width) + 1)
                                     .cast("int")).alias("bin"))
              .groupBy(group, "bin").agg(F.count(F.lit(1)).alias("count")))
    bins = stats.select(group, "n", "lo", "hi", "k",
                        F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    lower = F.col("lo") + (F.col("bin") - 1) * width
    upper = F.when(F.col("bin") == F.col("k"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)
    out = (bins.join(binned, on=[group, "bin"], how="left")
           .select(group, F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                   upper.alias("upper"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                   "n"))
    return out.select(group, "bin", "lower", "upper", "count",
                      (F.col("count") / (F.col("n") * (F.col("upper") - F.col("lower")))).alias("density"))


def density_by_group(values: DataFrame, group: str, value: str = "x", points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced grid points.

    Bandwidth is Scott's rule h = s n^(-1/5) with s the sample standard
    deviation; the grid runs from min - 3h to max + 3h.  Values are first
    collapsed to (value, multiplicity), so the kernel work grows with the
    number of distinct values rather than rows.  Groups with fewer than two
    values or no spread have no rows.
    """
    x = F.col(value)
    stats = (values.groupBy(group)
             .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(x).alias("s"),
                  F.min(x).alias("lo"), F.max(x).alias("hi"))
             .where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    distinct = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("m"))
    start = F.col("lo") - 3 * F.col("h")
    step = ((F.col("hi") + 3 * F.col("h")) - start) / F.lit(points - 1)
    grid = (distinct.join(F.broadcast(stats), on=group)
            .select(group, x, "m", "n", "h", start.alias("start"), step.alias("step"),
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")))
    gx = F.col("start") + F.col("point") * F.col("step")
    contrib = F.col("m") * normal_density((gx - x) / F.col("h"))
    return (grid.groupBy(group, "point")
            .agg(F.first(gx).alias("x"), F.sum(contrib).alias("k"),
                 F.first("n").alias("n"), F.first("h").alias("h"))
            .select(group, F.col("point").cast("int").alias("point"), "x",
                    (F.col("k") / (F.col("n") * F.col("h"))).alias("density")))


def quantiles_by_group(values: DataFrame, group: str, probabilities: Sequence[float],
                       value: str = "x", relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles per group with a bounded rank error, from mergeable sketches."""
    accuracy = int(round(1.0 / relative_error)) * 10
    qs = F.array(*[F.lit(float(p)) for p in probabilities])
    est = values.groupBy(group).agg(F.percentile_approx(F.col(value), qs, accuracy).alias("v"))
    return (est.select(group, F.posexplode("v").alias("i", "value"))
            .select(group, F.element_at(qs, F.col("i") + 1).alias("q"), "value"))



def call_record_quality(calls: DataFrame, type_col: str = "Call_type", duration: str = "Duration",
                        stuck_minutes: float = 1440.0, late_after: str = "1 day") -> DataFrame:
    """Per call type as written (null its own group), the anomalies that preprocessing passes through.

    rows; null, NaN, non-positive and stuck (``stuck_minutes``) durations;
    rows beyond the first per Call_id (copies and re-loads); and late loads,
    loaded more than ``late_after`` after the call started.
    """
    d = F.col(duration)
    late = F.col("Loaded_at") > F.col("Start_time") + F.expr(f"INTERVAL {late_after}")
    return (calls.groupBy(type_col)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(d.isNull(), 1)).alias("null_duration"),
                 F.count(F.when(F.isnan(d), 1)).alias("nan_duration"),
                 F.count(F.when(~F.isnan(d) & (d <= 0), 1)).alias("nonpositive_duration"),
                 F.count(F.when(d == F.lit(stuck_minutes), 1)).alias("stuck_duration"),
                 (F.count(F.lit(1)) - F.count_distinct("Call_id")).alias("repeated_call_ids"),
                 F.count(F.when(late, 1)).alias("late_loads")))


def subscriber_record_quality(subscribers: DataFrame, key: str = "User_id") -> DataFrame:
    """One row: record counts, repeated records, and keys that carry conflicting records.

    Each key's records are first reduced to distinct records (a partial
    aggregation), so a key repeated a million times costs one row per task.
    """
    per_record = subscribers.groupBy(*subscribers.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_record.groupBy(key).agg(F.count(F.lit(1)).alias("versions"),
                                          F.sum("copies").alias("rows"))
    return per_key.agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("versions").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("repeated_rows"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("conflicting_keys"))
