"""Retention operators on hand-made rows, and the laws that their jobs keep on damaged tables.  All rows here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attrition.operators import retention
from attrition.plans import jobs
from attrition.spec import SUBSCRIBER_SPEC


def test_clean_calls(spark):
    early, late = dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 2)
    rows = [(1, 7, "Day", 1.0, early, early), (1, 7, " eVe ", 2.0, early, late), (1, 7, " eVe ", 2.0, early, late),
            (2, 7, "SMS", float("nan"), early, early), (3, 7, None, 1.0, early, early), (4, 7, "Intl", -1.0, early, early),
            (5, 7, "NIGHT", 0.0, early, early), (6, 7, "Day", None, early, early), (6, 7, "Day", float("nan"), early, early),
            (7, 7, "Day", float("inf"), early, early), (8, 7, None, 1.0, early, early), (8, 7, "Zz", 3.0, early, early)]
    calls = spark.createDataFrame(rows, "Call_id long, User_id long, Call_type string, Duration double, Start_time timestamp, Loaded_at timestamp")
    found = {r.Call_id: (r.Call_type, r.Duration, r.reject_reason) for r in retention.clean_calls(calls, ["Day", "Eve", "Night", "Intl"]).collect()}
    assert found[1] == ("Eve", 2.0, None) and found[5] == ("Night", 0.0, None)
    assert found[2][0] == "SMS" and found[2][2] == "call_type" and found[3] == (None, 1.0, "call_type")
    assert found[4][2] == found[7][2] == "duration"
    assert found[6][1] != found[6][1] and found[6][2] == "duration"  # NaN before null
    assert found[8] == ("Zz", 3.0, "call_type")


def test_gain_table(spark):
    rows = [(1, 0.9)] * 2 + [(0, 0.9)] + [(0, 0.5)] * 6 + [(1, 0.1)]
    found = {r.decile: r for r in retention.gain_table(spark.createDataFrame(rows, "label int, Prob double")).collect()}
    assert {d: (r.subscribers, r.churned) for d, r in found.items()} == {1: (3, 2), 4: (6, 0), 10: (1, 1)}
    assert found[1].lift == pytest.approx((2 / 3) / 0.3) and found[4].captured == pytest.approx(2 / 3) and found[10].captured == 1
    none = retention.gain_table(spark.createDataFrame([(0, 0.2)], "label int, Prob double")).first()
    assert none.lift is None and none.captured is None and none.churn_rate == 0


def test_monthly_quality(spark):
    july, august = dt.datetime(2026, 7, 31, 23), dt.datetime(2026, 8, 1)
    served = spark.createDataFrame([(1, july, 0.9), (2, july, 0.2), (3, july, 0.7), (4, august, 0.4)],
                                   "request_id long, received_at timestamp, churn_prob double")
    outcomes = spark.createDataFrame([(1, july, "no"), (1, august, "yes"), (1, august, None), (2, august, "Yes"), (9, august, "yes")],
                                     "request_id long, reported_at timestamp, Churn string")
    first, second = retention.monthly_quality(served, outcomes).orderBy("month").collect()
    assert tuple(first) == (dt.date(2026, 7, 1), 3, 2, 1.0, 1.0, 1.0, 1.0, 1.0)
    assert tuple(second) == (dt.date(2026, 8, 1), 1, 0, 0.0, 0.0, 0.0, 0.0, None)


def test_reasons_are_the_highest_shap_values(spark, odd):
    reasons = jobs.churn_reasons(spark, odd).toPandas()
    assert (reasons.shap > 0).all() and reasons["rank"].between(1, 3).all()
    inputs = len(SUBSCRIBER_SPEC.feature_columns)
    shap = jobs.shap_values(spark, odd).groupBy("User_id").agg(F.count("*").alias("n"), F.max("shap").alias("best")).where(F.col("n") == inputs)
    best = {r.User_id: r.best for r in shap.collect()}  # subscribers with one feature row
    first = reasons[(reasons["rank"] == 1) & reasons.User_id.isin(best)]
    assert len(first) and all(abs(s - best[u]) < 1e-8 for u, s in zip(first.User_id, first.shap))


def test_written_calls_and_live_metrics(spark, odd, tmp_path):
    out = str(tmp_path / "calls")
    calls = jobs.clean_call_records(spark, odd, out)
    raw = spark.read.parquet(f"{odd}/call_records.parquet")
    assert calls.count() == raw.select("Call_id").distinct().count()
    assert spark.read.parquet(f"{out}/call_records.parquet").columns == raw.columns
    months = jobs.live_model_metrics(spark, odd).collect()
    assert sum(r.scored for r in months) == jobs.parse_score_requests(spark, odd).where("error is null").count()
