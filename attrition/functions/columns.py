"""Small JVM-side column expressions used across the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_LOSS_EPS = 1e-15


def yes_flag(col: str | Column, yes: str = "yes") -> Column:
    """1 when the text is exactly ``yes`` (case and blanks matter), else 0, null included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(yes), F.lit(1)).otherwise(F.lit(0))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sigmoid(margin: Column) -> Column:
    """Logistic function of a log-odds margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def clipped(p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def cross_entropy(label: Column, prob: Column) -> Column:
    """Per-row binary cross-entropy with the probability clipped away from 0 and 1."""
    p = clipped(prob)
    return -F.when(label == 1, F.log(p)).otherwise(F.log(F.lit(1.0) - p))


def quoted(name: str) -> str:
    """Back-quote a column name for use inside SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def normal_density(z: Column) -> Column:
    """Standard normal density."""
    return F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))


def keep_where(df, condition: Column, columns: list[str] | None = None):
    """Rows of ``df`` where ``condition`` holds, routed through a generator instead of a filter.

    The optimizer pushes a filter below the projections that compute its
    columns and copies their definitions into the predicate.  When those
    columns are costly (a parsed request's validation, a compiled model's
    score) that evaluates them twice or more per row.  A one-element
    generator keeps them computed once: each row yields itself when the
    condition holds and nothing otherwise.
    """
    from pyspark.sql import functions as F

    cols = columns if columns is not None else df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    return df.select(F.inline(F.when(condition, F.array(row))))
