"""Importance summed per batch equals the same figures over all SHAP values at once."""

from __future__ import annotations

import math

from attrition.plans import jobs


def test_importance_equals_that_of_all_values(spark, sf001):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r.class_label, r.feature): r for r in jobs.global_importance(spark, sf001).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    shap = jobs.shap_values(spark, sf001).toPandas().groupby("feature")
    assert len(got) == 2 * len(shap)
    for feature, rows in shap:
        for label, sign in ((1, 1), (0, -1)):
            mine = got[label, feature]
            assert math.isclose(mine.importance, rows["shap"].abs().mean(), rel_tol=1e-9, abs_tol=1e-12)
            if rows["shap"].nunique() > 1 and rows["value"].nunique() > 1:
                assert math.isclose(mine.correlation, sign * rows["shap"].corr(rows["value"]), abs_tol=1e-9)
            else:
                assert mine.correlation is None


def test_summary_has_the_values_of_the_top_features(spark, sf001):
    points = jobs.shap_summary_points(spark, sf001)
    top = jobs.top_features(spark, sf001).select("feature", "rank")
    plain = jobs.shap_values(spark, sf001).join(top, "feature").select(points.columns)
    assert points.count() == plain.count() > 0
    assert points.groupBy("rank").count().count() == 10
