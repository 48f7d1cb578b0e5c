"""Hand-written rows for the preprocessing, metric, tree and request rules."""

from __future__ import annotations

import math

import pytest

from attrition.functions.trees import load_model
from attrition.operators import encode, explain, metrics, profile, scoring
from attrition.operators.usage import usage_pivot
from attrition.plans.features import build_feature_table, preprocess_subscribers
from attrition.sources.tables import CALL_RECORDS, SUBSCRIBERS, TREE_NODES
from attrition.spec import SUBSCRIBER_SPEC as S

# Made-up subscriber and call records covering each preprocessing rule.
SUBS = [
    (1, "ME", 408, "yes", "no", 0, 4, "yes"),
    (2, "ZZ", 999, "Yes", None, None, 1, "no"),
    (3, None, None, "no", "yes", 7, 0, None),
    (4, "AK", 510, "no", "no", 0, 2, "no"),
]
CALLS = [
    (1, 1, "Day", 2.0), (2, 1, "Day", None), (3, 1, "Eve", None), (4, 2, "Other", 1.0),
    (5, 3, "Day", float("nan")), (6, 3, "Day", 1.0), (7, 9, "Day", 5.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    subs = spark.createDataFrame(SUBS, SUBSCRIBERS)
    calls = spark.createDataFrame([(i, u, t, d, None, None) for i, u, t, d in CALLS], CALL_RECORDS)
    return subs, calls


def test_flags_pivot_join_fill(spark, raw):
    subs, calls = raw
    rows = {r.User_id: r for r in preprocess_subscribers(subs, calls).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].Day_Mins, rows[1].Day_Calls) == (2.0, 1)
    assert (rows[1].Eve_Mins, rows[1].Eve_Calls) == (0.0, 0)
    assert (rows[2].Intl_Plan, rows[2].VMail_Plan, rows[2].VMail_Message) == (0, 0, 0)
    assert (rows[3].Day_Mins, rows[3].Day_Calls, rows[3].Area_Code, rows[3].Churn) == (0.0, 2, 0, 0)
    assert rows[3].State is None
    assert rows[4].Day_Mins == 0.0 and rows[4].Night_Calls == 0


def test_pivot_keeps_nulls_before_fill(spark, raw):
    _, calls = raw
    rows = {r.User_id: r for r in usage_pivot(calls).collect()}
    assert (rows[1].Eve_Mins, rows[1].Eve_Calls) == (None, 0)
    assert (rows[1].Night_Mins, rows[1].Night_Calls) == (None, None)
    assert math.isnan(rows[3].Day_Mins) and rows[3].Day_Calls == 2
    assert rows[2].Day_Mins is None and rows[2].Day_Calls is None
    assert 9 in rows


def test_indicators_and_active_filter(spark, raw):
    subs, calls = raw
    feats = build_feature_table(preprocess_subscribers(subs, calls))
    assert feats.columns[:12] == list(S.numeric_features)
    assert len(feats.columns) == 68
    r2 = feats.where("User_id = 2").first().asDict()
    assert all(r2[c] == 0 for c in S.area_indicators + S.state_indicators)
    r1 = feats.where("User_id = 1").first().asDict()
    assert r1["Area_Code=408"] == 1 and r1["State=ME"] == 1
    active = sorted(r.User_id for r in encode.filter_active(feats, "Churn").collect())
    assert active == [2, 3, 4]


def test_state_churn_counts_drops_states_without_churners(spark, raw):
    subs, _ = raw
    rows = profile.segment_churn_counts(subs).collect()
    assert [(r.State, r.Total, r.Left) for r in rows] == [("ME", 1, 1)]


SCORED = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.5), (0, 0.3), (1, 0.2), (0, 0.1)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(SCORED, "label int, Prob double")


def test_threshold_metrics(scored):
    c = metrics.confusion_counts(scored).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (2, 1, 2, 3)
    m = metrics.classification_metrics(scored).first()
    assert m.accuracy == pytest.approx(0.625)
    assert m.precision == pytest.approx(2 / 3)
    assert m.recall == pytest.approx(0.5)
    assert m.f1 == pytest.approx(4 / 7)
    g = metrics.quality_gate(scored).first()
    assert not (g.recall_ok or g.accuracy_ok or g.precision_ok or g.passed)


def test_ranking_metrics(scored):
    r = metrics.ranking_metrics(scored).first()
    assert r.roc_auc == pytest.approx(0.6875)
    assert r.average_precision == pytest.approx(0.709524, abs=1e-6)
    assert metrics.log_loss(scored).first().log_loss == pytest.approx(0.674464, abs=1e-6)
    h = metrics.hard_label_ranking_metrics(scored).first()
    assert (h.roc_auc, h.average_precision) == (pytest.approx(0.625), pytest.approx(0.583333, abs=1e-6))


def test_curves_keep_every_threshold(scored):
    roc = metrics.roc_curve(scored).collect()
    assert len(roc) == 7
    assert any(r.threshold is None and r.fpr == 0 and r.tpr == 0 for r in roc)
    pr = metrics.pr_curve(scored).collect()
    assert any(r.threshold is None and r.precision == 1 and r.recall == 0 for r in pr)


def test_report_rows(scored):
    rows = {r.row_label: r for r in metrics.classification_report(scored).collect()}
    assert set(rows) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rows["accuracy"].precision is None and rows["accuracy"].f1 == pytest.approx(0.625)
    assert rows["1"].support == 4 and rows["0"].support == 4


def test_degenerate_inputs(spark):
    one = spark.createDataFrame([(1, 0.7), (1, 0.2)], "label int, Prob double")
    r = metrics.ranking_metrics(one).first()
    assert r.roc_auc is None and r.average_precision == pytest.approx(1.0)
    tied = spark.createDataFrame([(1, 0.5), (0, 0.5)], "label int, Prob double")
    assert metrics.ranking_metrics(tied).first().roc_auc == pytest.approx(0.5)
    empty = spark.createDataFrame([], "label int, Prob double")
    assert metrics.ranking_metrics(empty).first().roc_auc is None
    assert metrics.log_loss(empty).first().log_loss is None
    assert len(metrics.confusion_matrix(empty).collect()) == 4
    none_pred = spark.createDataFrame([(1, 0.1), (0, 0.2)], "label int, Prob double")
    m = metrics.classification_metrics(none_pred).first()
    assert m.precision == 0.0 and m.f1 == 0.0


# A two-tree model: tree 0 splits on service calls then the international plan, tree 1 on day minutes.
NODES = [
    (1, 0, 0, "CustServ_Calls", 3.5, 1, 2, None, 100),
    (1, 0, 1, None, None, None, None, -2.0, 80),
    (1, 0, 2, "Intl_Plan", 0.5, 3, 4, None, 20),
    (1, 0, 3, None, None, None, None, 0.0, 15),
    (1, 0, 4, None, None, None, None, 2.0, 5),
    (1, 1, 0, "Day_Mins", 100.05, 1, 2, None, 100),
    (1, 1, 1, None, None, None, None, -0.2, 75),
    (1, 1, 2, None, None, None, None, 0.6, 25),
]


@pytest.fixture(scope="module")
def two_trees(spark):
    return spark.createDataFrame(NODES, TREE_NODES)


def _rows(spark, cases):
    cols = {c: 0.0 for c in S.feature_columns}
    data = []
    for i, (cs, ip, dm) in enumerate(cases):
        row = dict(cols, CustServ_Calls=cs, Intl_Plan=ip, Day_Mins=dm)
        data.append(tuple([i] + [float(row[c]) for c in S.feature_columns]))
    schema = "User_id bigint, " + ", ".join(f"`{c}` double" for c in S.feature_columns)
    return spark.createDataFrame(data, schema)


def test_two_tree_shap_and_score(spark, two_trees):
    model = load_model(two_trees, 1)
    df = _rows(spark, [(2, 0, 50.0), (2, 1, 150.0), (5, 0, 50.0), (5, 1, 150.0)])
    sv = {(r.User_id, r.feature): r.shap for r in
          explain.shap_values(df, model, S.feature_columns).collect()}
    expect = {0: (-0.45, -0.05), 1: (-0.65, 0.15), 2: (1.8, -0.3), 3: (2.6, 0.9)}
    for uid, (cs, ip) in expect.items():
        assert sv[(uid, "CustServ_Calls")] == pytest.approx(cs)
        assert sv[(uid, "Intl_Plan")] == pytest.approx(ip)
        assert sv[(uid, "Day_Mins")] == pytest.approx(-0.2 if uid % 2 == 0 else 0.6)
        assert sv[(uid, "Eve_Mins")] == 0.0
    base = scoring.base_values(two_trees).first().base_value
    assert base == pytest.approx(-1.5)
    probs = {r.User_id: r.Prob for r in scoring.score(df, model, ["User_id"]).collect()}
    for uid in expect:
        total = base + sum(v for (u, _), v in sv.items() if u == uid)
        assert math.log(probs[uid] / (1 - probs[uid])) == pytest.approx(total)


# A request body made up for these tests.
EXAMPLE = ('{"State": "OR", "Area_Code": 510, "Intl_Plan": 0, "VMail_Plan": 1, "VMail_Message": 7, '
           '"CustServ_Calls": 2, "Day_Mins": 93.25, "Day_Calls": 64, "Eve_Mins": 41.5, "Eve_Calls": 33, '
           '"Night_Mins": 300.75, "Night_Calls": 119, "Intl_Mins": 5.5, "Intl_Calls": 9}')
