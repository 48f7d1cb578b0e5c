"""DuckDB SQL that states the result of each job whose output SQL can express.

Every statement runs over the raw tables registered as views under their own
names (subscribers, call_records, score_requests, training_runs,
tree_nodes).  The tests run each job and its statement and compare rows.
"""

from __future__ import annotations

from attrition.spec import SUBSCRIBER_SPEC as _S

_TYPES = _S.call_types


def _usage_cols(alias: str = "u") -> str:
    parts = []
    for t in _TYPES:
        parts.append(f"CASE WHEN isnan({alias}.{t}_Mins) OR {alias}.{t}_Mins IS NULL "
                     f"THEN 0.0 ELSE {alias}.{t}_Mins END AS {t}_Mins")
        parts.append(f"CAST(coalesce({alias}.{t}_Calls, 0) AS BIGINT) AS {t}_Calls")
    return ",\n       ".join(parts)


def _pivot_cols() -> str:
    parts = []
    for t in _TYPES:
        parts.append(f"sum(CASE WHEN Call_type = '{t}' THEN Duration END) AS {t}_Mins")
        parts.append(f"CASE WHEN count(CASE WHEN Call_type = '{t}' THEN 1 END) > 0 "
                     f"THEN count(CASE WHEN Call_type = '{t}' THEN Duration END) END AS {t}_Calls")
    return ",\n         ".join(parts)


# Minutes and calls per calling user for the four listed call types; nothing filled.
USAGE_PIVOT = f"""
SELECT User_id,
         {_pivot_cols()}
FROM call_records GROUP BY User_id
"""

# One row per subscriber record: exact-'yes' flags, usage per listed type, numeric nulls and NaN to 0.
PREPROCESS_SUBSCRIBERS = f"""
SELECT s.User_id AS User_id,
       s.State AS State,
       coalesce(s.Area_Code, 0) AS Area_Code,
       CASE WHEN s.Intl_Plan = 'yes' THEN 1 ELSE 0 END AS Intl_Plan,
       CASE WHEN s.VMail_Plan = 'yes' THEN 1 ELSE 0 END AS VMail_Plan,
       coalesce(s.VMail_Message, 0) AS VMail_Message,
       coalesce(s.CustServ_Calls, 0) AS CustServ_Calls,
       CASE WHEN s.Churn = 'yes' THEN 1 ELSE 0 END AS Churn,
       {_usage_cols()}
FROM subscribers s LEFT JOIN ({USAGE_PIVOT}) u ON s.User_id = u.User_id
"""


def _indicator_cols() -> str:
    parts = [f'CASE WHEN Area_Code = {a} THEN 1 ELSE 0 END AS "Area_Code={a}"' for a in _S.area_codes]
    parts += [f"CASE WHEN State = '{s}' THEN 1 ELSE 0 END AS \"State={s}\"" for s in _S.states]
    return ",\n       ".join(parts)


# The 68-column feature table: 12 numeric inputs, 54 indicators, label, key.
FEATURE_TABLE = f"""
SELECT {", ".join(_S.numeric_features)},
       {_indicator_cols()},
       Churn, User_id
FROM ({PREPROCESS_SUBSCRIBERS}) p
"""

_QUOTED_FEATURES = ", ".join(f'CAST("{c}" AS DOUBLE)' for c in _S.feature_columns)

# Each feature row's inputs as one positional list of doubles.
FEATURE_VECTORS = f"""
SELECT User_id, [{_QUOTED_FEATURES}] AS features FROM ({FEATURE_TABLE}) f
"""

# Long-form usage per (call type as written, user), null and NaN durations skipped.
USAGE_BY_TYPE = """
SELECT Call_type, User_id,
       coalesce(sum(CASE WHEN NOT isnan(Duration) THEN Duration END), 0.0) AS Mins,
       count(CASE WHEN NOT isnan(Duration) THEN Duration END) AS Calls
FROM call_records WHERE Call_type IS NOT NULL GROUP BY Call_type, User_id
"""

STATE_VALUE_COUNTS = """
SELECT State, count(*) AS count FROM subscribers WHERE State IS NOT NULL
GROUP BY State ORDER BY count DESC, State
"""

CALL_TYPE_COUNTS = """
SELECT Call_type, count(*) AS count FROM call_records WHERE Call_type IS NOT NULL
GROUP BY Call_type ORDER BY count DESC, Call_type
"""

CHURN_LABEL_COUNTS = """
SELECT Churn, count(*) AS count FROM subscribers WHERE Churn IS NOT NULL
GROUP BY Churn ORDER BY count DESC, Churn
"""

DISTINCT_STATES = "SELECT DISTINCT State FROM subscribers WHERE State IS NOT NULL"

ACTIVE_SUBSCRIBER_COUNT = f"SELECT count(*) AS n_active FROM ({FEATURE_TABLE}) f WHERE Churn = 0"

STATE_CHURN_COUNTS = """
SELECT State, count(*) AS Total, count(CASE WHEN Churn = 'yes' THEN 1 END) AS "Left"
FROM subscribers WHERE State IS NOT NULL GROUP BY State
HAVING count(CASE WHEN Churn = 'yes' THEN 1 END) > 0
"""

PREVIEW_SUBSCRIBERS = """
SELECT * FROM subscribers
ORDER BY User_id NULLS FIRST, State NULLS FIRST, Area_Code NULLS FIRST, Intl_Plan NULLS FIRST,
         VMail_Plan NULLS FIRST, VMail_Message NULLS FIRST, CustServ_Calls NULLS FIRST, Churn NULLS FIRST
LIMIT 5
"""

CHURN_RATE_BY_SERVICE_CALLS = f"""
SELECT CustServ_Calls, count(*) AS subscribers, CAST(sum(Churn) AS BIGINT) AS churned,
       sum(Churn) / count(*) AS churn_rate
FROM ({PREPROCESS_SUBSCRIBERS}) p GROUP BY CustServ_Calls
"""

CHURN_RATE_BY_PLAN = f"""
SELECT Intl_Plan, VMail_Plan, count(*) AS subscribers, CAST(sum(Churn) AS BIGINT) AS churned,
       sum(Churn) / count(*) AS churn_rate
FROM ({PREPROCESS_SUBSCRIBERS}) p GROUP BY Intl_Plan, VMail_Plan
"""

USAGE_BY_CHURN = f"""
SELECT Churn, count(*) AS subscribers,
       {", ".join(f"avg({c}) AS avg_{c}" for c in _S.usage_columns)}
FROM ({PREPROCESS_SUBSCRIBERS}) p GROUP BY Churn
"""

FEATURE_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, "
    f"max(CAST({c} AS DOUBLE)) AS max FROM ({FEATURE_TABLE}) f"
    for c in _S.numeric_features)

_LISTED = ", ".join(f"'{t}'" for t in _TYPES)

# Durations of the listed call types without null and NaN.
LISTED_DURATIONS = f"""
SELECT Call_type, Duration AS x FROM call_records
WHERE Call_type IN ({_LISTED}) AND Duration IS NOT NULL AND NOT isnan(Duration)
"""

DURATION_HISTOGRAM_BY_TYPE = f"""
WITH v AS ({LISTED_DURATIONS}),
st AS (
  SELECT Call_type, count(*) AS n, min(x) AS lo0, max(x) AS hi0,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS r
  FROM v GROUP BY Call_type
),
k AS (
  SELECT Call_type, n,
         CASE WHEN hi0 > lo0 THEN lo0 ELSE lo0 - 0.5 END AS lo,
         CASE WHEN hi0 > lo0 THEN hi0 ELSE hi0 + 0.5 END AS hi,
         CASE WHEN hi0 > lo0 THEN greatest(1, CAST(CASE WHEN r > 0
              THEN least(50, ceil((hi0 - lo0) / (2 * r * pow(n, -1.0 / 3))))
              ELSE least(50, ceil(sqrt(n))) END AS INTEGER)) ELSE 1 END AS k
  FROM st
),
b AS (SELECT k.*, unnest(range(1, k + 1)) AS bin FROM k),
c AS (
  SELECT v.Call_type, least(k.k, CAST(floor((v.x - k.lo) / ((k.hi - k.lo) / k.k)) + 1 AS INTEGER)) AS bin,
         count(*) AS cnt
  FROM v JOIN k ON v.Call_type = k.Call_type GROUP BY 1, 2
)
SELECT b.Call_type, CAST(b.bin AS INTEGER) AS bin,
       b.lo + (b.bin - 1) * ((b.hi - b.lo) / b.k) AS lower,
       CASE WHEN b.bin = b.k THEN b.hi ELSE b.lo + b.bin * ((b.hi - b.lo) / b.k) END AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count,
       coalesce(c.cnt, 0) / (b.n * ((CASE WHEN b.bin = b.k THEN b.hi ELSE b.lo + b.bin * ((b.hi - b.lo) / b.k) END)
                                    - (b.lo + (b.bin - 1) * ((b.hi - b.lo) / b.k)))) AS density
FROM b LEFT JOIN c ON b.Call_type = c.Call_type AND b.bin = c.bin
"""

DURATION_DENSITY_BY_TYPE = f"""
WITH v AS ({LISTED_DURATIONS}),
st AS (
  SELECT Call_type, count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi
  FROM v GROUP BY Call_type HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
h AS (SELECT *, s * pow(n, -0.2) AS h FROM st),
g AS (
  SELECT Call_type, n, h, p AS point,
         (lo - 3 * h) + p * (((hi + 3 * h) - (lo - 3 * h)) / 99) AS gx
  FROM h, range(0, 100) t(p)
)
SELECT g.Call_type, CAST(g.point AS INTEGER) AS point, g.gx AS x,
       sum(exp(-0.5 * ((g.gx - v.x) / g.h) * ((g.gx - v.x) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN v ON g.Call_type = v.Call_type
GROUP BY g.Call_type, g.point, g.gx, g.n, g.h
"""


_DEFAULT_MODEL = 8000000000003
_FEATURE_DOUBLES = ", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in _S.feature_columns)
_FEATURE_NAMES = ", ".join(f'"{c}"' for c in _S.feature_columns)


def _walk(source: str, model_filter: str) -> str:
    """CTEs that walk every row of ``source`` down every tree of the selected models.

    Defines f (the rows with a row id), nodes, and leaf_values(rid, model_id,
    tree, value) for the leaf each row reaches in each tree.  Damaged trees
    follow the scoring rules: no feature means leaf, a null threshold goes
    right, a missing child or null value adds nothing.
    """
    return f"""
WITH RECURSIVE f AS (
  SELECT row_number() OVER () AS rid, * FROM ({source}) src
),
vals AS (
  UNPIVOT (SELECT rid, {_FEATURE_DOUBLES} FROM f) ON {_FEATURE_NAMES} INTO NAME feature VALUE v
),
nodes AS (
  SELECT DISTINCT model_id, tree, node, feature, threshold, "left", "right", value
  FROM tree_nodes WHERE {model_filter}
),
sizes AS (SELECT model_id, tree, count(*) AS n_nodes FROM nodes GROUP BY model_id, tree),
walk(rid, model_id, tree, node, depth) AS (
  SELECT f.rid, t.model_id, t.tree, 0, 0 FROM f, (SELECT DISTINCT model_id, tree FROM nodes) t
  UNION ALL
  SELECT w.rid, w.model_id, w.tree, CASE WHEN x.v <= n.threshold THEN n."left" ELSE n."right" END,
         w.depth + 1
  FROM walk w JOIN nodes n ON n.model_id = w.model_id AND n.tree = w.tree AND n.node = w.node
  JOIN sizes z ON z.model_id = w.model_id AND z.tree = w.tree
  JOIN vals x ON x.rid = w.rid AND x.feature = n.feature
  WHERE n.feature IS NOT NULL AND w.depth < z.n_nodes
),
leaf_values AS (
  SELECT w.rid, w.model_id, w.tree, coalesce(n.value, 0.0) AS value
  FROM walk w JOIN nodes n ON n.model_id = w.model_id AND n.tree = w.tree AND n.node = w.node
  WHERE n.feature IS NULL
)"""


# Per row (and model): leaf values summed in tree order within chunks of 8 trees, then chunk sums in order.
_CHUNKED_MARGINS = """ordinals AS (
  SELECT model_id, tree, (dense_rank() OVER (PARTITION BY model_id ORDER BY tree) - 1) // 8 AS chunk
  FROM (SELECT DISTINCT model_id, tree FROM nodes) t
),
chunk_sums AS (
  SELECT l.rid, l.model_id, o.chunk, list_reduce(list(l.value ORDER BY l.tree), lambda a, b: a + b) AS s
  FROM leaf_values l JOIN ordinals o ON o.model_id = l.model_id AND o.tree = l.tree
  GROUP BY l.rid, l.model_id, o.chunk
),
margins AS (
  SELECT rid, model_id, list_reduce(list(s ORDER BY chunk), lambda a, b: a + b) AS m
  FROM chunk_sums GROUP BY rid, model_id
)"""


def scored_rows(model_id: int = _DEFAULT_MODEL, source: str = FEATURE_TABLE, extra: str = "",
                keys: str = "f.User_id, f.Churn AS label") -> str:
    """Rows of ``source`` scored by walking each tree of the model node by node.

    Output: rid, the ``keys`` columns, Prob and the ``extra`` columns.  Leaves
    are added as the compiled model adds them: in tree order within chunks of
    8 trees, then the chunk sums in order.
    """
    extra_sel = f", {extra}" if extra else ""
    return _walk(source, f"model_id = {model_id}") + f""",
{_CHUNKED_MARGINS}
SELECT f.rid, {keys}, 1 / (1 + exp(-coalesce(m.m, 0.0))) AS Prob{extra_sel}
FROM f LEFT JOIN margins m ON m.rid = f.rid
"""


def _grouped_ranking(scored: str, group: str, score: str = "p") -> str:
    """ROC AUC, average precision and log loss per group of (group, label, score) rows."""
    return f"""
WITH g AS (
  SELECT {group}, {score} AS t, count(CASE WHEN label = 1 THEN 1 END) AS pos,
         count(CASE WHEN label = 0 THEN 1 END) AS neg
  FROM ({scored}) s GROUP BY {group}, {score}
),
c AS (
  SELECT {group}, t, pos, neg,
         sum(pos) OVER (PARTITION BY {group} ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (PARTITION BY {group} ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (PARTITION BY {group}) AS P, sum(neg) OVER (PARTITION BY {group}) AS N
  FROM g
)
SELECT {group},
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc,
       CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS average_precision,
       sum(pos * -ln(least(greatest(t, 1e-15), 1 - 1e-15))
           + neg * -ln(1 - least(greatest(t, 1e-15), 1 - 1e-15))) / sum(pos + neg) AS log_loss
FROM c GROUP BY {group}
"""


_CURVE_POINTS = _walk(FEATURE_TABLE, f"model_id = {_DEFAULT_MODEL}") + """,
trees AS (SELECT DISTINCT tree FROM nodes),
per_tree AS (
  SELECT f.rid, f.Churn AS label, t.tree, coalesce(l.value, 0.0) AS value
  FROM f CROSS JOIN trees t LEFT JOIN leaf_values l ON l.rid = f.rid AND l.tree = t.tree
),
per_row AS (SELECT rid, label, list(value ORDER BY tree) AS vals FROM per_tree GROUP BY rid, label),
chunked AS (
  SELECT rid, label, vals,
         list_transform(range(0, CAST(ceil(len(vals) / 8) AS BIGINT)),
                        lambda j: list_reduce(list_slice(vals, 8 * j + 1, 8 * j + 8), lambda a, b: a + b)) AS cs
  FROM per_row
),
running AS (
  SELECT label, k, (k - 1) // 8 AS j,
         list_reduce(list_slice(vals, 8 * ((k - 1) // 8) + 1, k), lambda a, b: a + b) AS inner_sum, cs
  FROM chunked, range(1, (SELECT count(*) FROM trees) + 1) r(k)
)
SELECT CAST(k AS INTEGER) AS iteration, label,
       1 / (1 + exp(-(CASE WHEN j = 0 THEN inner_sum
                           ELSE list_reduce(list_slice(cs, 1, j), lambda a, b: a + b) + inner_sum END))) AS p
FROM running
"""

LEARNING_CURVE = f"""
SELECT iteration, log_loss, roc_auc FROM ({_grouped_ranking(_CURVE_POINTS, "iteration")}) r
"""

_ALL_MODEL_SCORES = _walk(FEATURE_TABLE, "true") + f""",
{_CHUNKED_MARGINS}
SELECT m.model_id, f.Churn AS label, 1 / (1 + exp(-m.m)) AS p
FROM f JOIN margins m ON m.rid = f.rid
"""

COMPARE_MODEL_VERSIONS = f"""
WITH r AS ({_grouped_ranking(_ALL_MODEL_SCORES, "model_id")}),
t AS (SELECT model_id, CAST(count(DISTINCT tree) AS INTEGER) AS trees FROM tree_nodes GROUP BY model_id)
SELECT t.model_id, t.trees, r.roc_auc, r.average_precision, r.log_loss
FROM t LEFT JOIN r ON r.model_id = t.model_id
"""


SCORED = scored_rows()

SCORE_ALL_SUBSCRIBERS = f"SELECT User_id, label, Prob FROM ({SCORED}) s"

THRESHOLD_PREDICTIONS = f"""
SELECT User_id, label, Prob, CASE WHEN Prob > 0.5 THEN 1 ELSE 0 END AS predicted FROM ({SCORED}) s
"""

BATCH_SCORE_ACTIVE = f"SELECT User_id, Prob FROM ({SCORED}) s WHERE label = 0"

_COUNTS = f"""
SELECT count(CASE WHEN label = 1 AND Prob > 0.5 THEN 1 END) AS tp,
       count(CASE WHEN label = 0 AND Prob > 0.5 THEN 1 END) AS fp,
       count(CASE WHEN label = 1 AND NOT Prob > 0.5 THEN 1 END) AS fn,
       count(CASE WHEN label = 0 AND NOT Prob > 0.5 THEN 1 END) AS tn,
       count(*) AS n
FROM ({SCORED}) s
"""


def _r(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num}) / CAST(({den}) AS DOUBLE) END"


CONFUSION_MATRIX = f"""
WITH c AS ({_COUNTS})
SELECT 0 AS actual, 0 AS predicted, tn AS count FROM c UNION ALL
SELECT 0, 1, fp FROM c UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c
"""

CLASSIFICATION_METRICS = f"""
WITH c AS ({_COUNTS})
SELECT {_r("tp + tn", "n")} AS accuracy, {_r("tp", "tp + fp")} AS precision,
       {_r("tp", "tp + fn")} AS recall, {_r("2 * tp", "2 * tp + fp + fn")} AS f1 FROM c
"""

CLASSIFICATION_REPORT = f"""
WITH c AS ({_COUNTS}),
k AS (
  SELECT {_r("tn", "tn + fn")} AS p0, {_r("tn", "tn + fp")} AS r0, {_r("2 * tn", "2 * tn + fn + fp")} AS f0,
         {_r("tp", "tp + fp")} AS p1, {_r("tp", "tp + fn")} AS r1, {_r("2 * tp", "2 * tp + fp + fn")} AS f1,
         tn + fp AS s0, tp + fn AS s1, n, {_r("tp + tn", "n")} AS acc FROM c
)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM k UNION ALL
SELECT '1', p1, r1, f1, s1 FROM k UNION ALL
SELECT 'accuracy', NULL, NULL, acc, n FROM k UNION ALL
SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM k UNION ALL
SELECT 'weighted avg', {_r("p0 * s0 + p1 * s1", "n")}, {_r("r0 * s0 + r1 * s1", "n")},
       {_r("f0 * s0 + f1 * s1", "n")}, n FROM k
"""


def _threshold_rows(scored: str, score: str = "Prob") -> str:
    return f"""
WITH g AS (
  SELECT {score} AS threshold, count(CASE WHEN label = 1 THEN 1 END) AS pos,
         count(CASE WHEN label = 0 THEN 1 END) AS neg
  FROM ({scored}) s WHERE {score} IS NOT NULL GROUP BY {score}
),
t AS (
  SELECT threshold, pos, neg,
         sum(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N
  FROM g
)
SELECT threshold, pos, neg, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(P - tp AS BIGINT) AS fn, CAST(N - fp AS BIGINT) AS tn, P, N FROM t
"""


THRESHOLD_TABLE = f"SELECT threshold, tp, fp, fn, tn FROM ({_threshold_rows(SCORED)}) t"

ROC_CURVE = f"""
SELECT threshold, CASE WHEN N = 0 THEN NULL ELSE fp / N END AS fpr,
       CASE WHEN P = 0 THEN NULL ELSE tp / P END AS tpr FROM ({_threshold_rows(SCORED)}) t
UNION ALL SELECT NULL, 0.0, 0.0
"""

PR_CURVE = f"""
SELECT threshold, tp / (tp + fp) AS precision, CASE WHEN P = 0 THEN NULL ELSE tp / P END AS recall
FROM ({_threshold_rows(SCORED)}) t
UNION ALL SELECT NULL, 1.0, 0.0
"""


def _ranking(scored: str, score: str = "Prob") -> str:
    return f"""
SELECT CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(neg * (tp - pos + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc,
       CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS average_precision
FROM ({_threshold_rows(scored, score)}) t
"""


ROC_AUC = f"SELECT roc_auc FROM ({_ranking(SCORED)}) r"
AVERAGE_PRECISION = f"SELECT average_precision FROM ({_ranking(SCORED)}) r"

LOG_LOSS = f"""
SELECT avg(CASE WHEN label = 1 THEN -ln(least(greatest(Prob, 1e-15), 1 - 1e-15))
                ELSE -ln(1 - least(greatest(Prob, 1e-15), 1 - 1e-15)) END) AS log_loss
FROM ({SCORED}) s
"""

HARD_LABEL_RANKING_METRICS = _ranking(
    f"SELECT label, CAST(CASE WHEN Prob > 0.5 THEN 1 ELSE 0 END AS DOUBLE) AS hard FROM ({SCORED}) s", "hard")

RELEASE_QUALITY_GATE = f"""
WITH m AS ({CLASSIFICATION_METRICS})
SELECT accuracy, precision, recall, recall > 0.7 AS recall_ok, accuracy > 0.9 AS accuracy_ok,
       precision > 0.9 AS precision_ok, recall > 0.7 AND accuracy > 0.9 AND precision > 0.9 AS passed
FROM m
"""

_FEATURES_WITH_STATE = FEATURE_TABLE.replace("Churn, User_id\nFROM", "Churn, User_id, State\nFROM")
_SCORED_WITH_STATE = scored_rows(_DEFAULT_MODEL, _FEATURES_WITH_STATE, "f.State")

METRICS_BY_STATE = f"""
WITH c AS (
  SELECT State, count(CASE WHEN label = 1 AND Prob > 0.5 THEN 1 END) AS tp,
         count(CASE WHEN label = 0 AND Prob > 0.5 THEN 1 END) AS fp,
         count(CASE WHEN label = 1 AND NOT Prob > 0.5 THEN 1 END) AS fn,
         count(CASE WHEN label = 0 AND NOT Prob > 0.5 THEN 1 END) AS tn, count(*) AS n
  FROM ({_SCORED_WITH_STATE}) s GROUP BY State
)
SELECT State, n AS rows, {_r("tp + tn", "n")} AS accuracy, {_r("tp", "tp + fp")} AS precision,
       {_r("tp", "tp + fn")} AS recall, {_r("2 * tp", "2 * tp + fp + fn")} AS f1 FROM c
"""

RISK_BY_STATE = f"""
SELECT State, count(*) AS active, sum(Prob) AS expected_churners, sum(Prob) / count(*) AS mean_prob
FROM ({_SCORED_WITH_STATE}) s WHERE label = 0 GROUP BY State
"""

TOP_RISK_SUBSCRIBERS = f"""
WITH b AS (SELECT User_id, max(Prob) AS Prob FROM ({SCORED}) s WHERE label = 0 GROUP BY User_id)
SELECT CAST(row_number() OVER (ORDER BY Prob DESC, User_id) AS INTEGER) AS rank, User_id, Prob
FROM b ORDER BY Prob DESC, User_id LIMIT 100
"""

LATEST_SUCCESSFUL_RUN = """
SELECT pipeline_id, entity_id, updated_at, artefact_id FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline_id
        ORDER BY updated_at DESC NULLS LAST, entity_id, artefact_id NULLS LAST) AS rn
  FROM training_runs WHERE status = 'Succeeded') r
WHERE rn = 1
"""

SHAP_BASE_VALUE = """
WITH n AS (SELECT DISTINCT * FROM tree_nodes),
t AS (
  SELECT model_id, tree, sum(CASE WHEN feature IS NULL THEN cover * value END) AS w,
         max(CASE WHEN node = 0 THEN cover END) AS root
  FROM n GROUP BY model_id, tree
)
SELECT model_id, sum(w / root) AS base_value FROM t GROUP BY model_id
"""


_REQUEST_FIELDS = (_S.state_column, _S.area_column) + _S.numeric_features


def _j(field: str) -> str:
    return f"json_extract(body, '$.{field}')"


_MISSING = " OR ".join(f"{_j(f)} IS NULL" for f in _REQUEST_FIELDS)
_NULLS = " OR ".join(f"json_type({_j(f)}) = 'NULL'" for f in _REQUEST_FIELDS)
_INTS = "('BIGINT', 'UBIGINT')"
_NUMS = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _typed(field: str) -> str:
    if field == _S.state_column:
        return f"json_type({_j(field)}) = 'VARCHAR'"
    if field.endswith("_Mins"):
        return f"json_type({_j(field)}) IN {_NUMS}"
    return f"json_type({_j(field)}) IN {_INTS}"


_WRONG = " OR ".join(f"NOT ({_typed(f)})" for f in _REQUEST_FIELDS)
_REQ_VALUES = ", ".join(f"CAST({_j(f)} AS DOUBLE)" for f in _S.numeric_features)
_REQ_AREAS = ", ".join(
    f"CASE WHEN CAST({_j(_S.area_column)} AS BIGINT) = {a} THEN 1.0 ELSE 0.0 END" for a in _S.area_codes)
_REQ_STATES = ", ".join(
    f"CASE WHEN json_extract_string(body, '$.{_S.state_column}') = '{s}' THEN 1.0 ELSE 0.0 END"
    for s in _S.states)

# One row per distinct request: the first error that applies, or the 66 inputs.
PARSE_SCORE_REQUESTS = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, received_at, body FROM score_requests),
e AS (
  SELECT request_id, received_at, body,
         CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not_json'
              WHEN {_MISSING} THEN 'missing_field'
              WHEN {_NULLS} THEN 'null_field'
              WHEN {_WRONG} THEN 'wrong_type' END AS error
  FROM r
)
SELECT request_id, received_at, error,
       CASE WHEN error IS NULL THEN [{_REQ_VALUES}, {_REQ_AREAS}, {_REQ_STATES}] END AS features
FROM e
"""

REQUEST_REJECT_COUNTS = f"""
SELECT error, count(*) AS requests FROM ({PARSE_SCORE_REQUESTS}) p WHERE error IS NOT NULL GROUP BY error
"""

_REQUEST_INPUTS = f"""
SELECT request_id, received_at, features,
       {", ".join(f'features[{i + 1}] AS "{c}"' for i, c in enumerate(_S.feature_columns))}
FROM ({PARSE_SCORE_REQUESTS}) p WHERE error IS NULL
"""

_SCORED_REQUESTS = scored_rows(_DEFAULT_MODEL, _REQUEST_INPUTS, extra="f.features",
                               keys="f.request_id, f.received_at")

STREAM_SCORE_REQUESTS = f"""
SELECT request_id, received_at, Prob AS churn_prob FROM ({_SCORED_REQUESTS}) s
"""

_FEATURE_NAME_LIST = "[" + ", ".join(f"'{c}'" for c in _S.feature_columns) + "]"

STREAM_LIVE_DISTRIBUTIONS = f"""
WITH s AS ({_SCORED_REQUESTS}),
v AS (
  SELECT {_FEATURE_NAME_LIST}[i] AS feature, features[i] AS bin_value
  FROM s, range(1, {len(_S.feature_columns) + 1}) t(i)
  UNION ALL
  SELECT 'churn_prob', floor(Prob * 100) / 100.0 FROM s
)
SELECT feature, bin_value, count(*) AS count FROM v GROUP BY feature, bin_value
"""

CALL_RECORD_QUALITY = """
SELECT Call_type, count(*) AS rows,
       count(CASE WHEN Duration IS NULL THEN 1 END) AS null_duration,
       count(CASE WHEN isnan(Duration) THEN 1 END) AS nan_duration,
       count(CASE WHEN NOT isnan(Duration) AND Duration <= 0 THEN 1 END) AS nonpositive_duration,
       count(CASE WHEN Duration = 1440 THEN 1 END) AS stuck_duration,
       count(*) - count(DISTINCT Call_id) AS repeated_call_ids,
       count(CASE WHEN Loaded_at > Start_time + INTERVAL 1 DAY THEN 1 END) AS late_loads
FROM call_records GROUP BY Call_type
"""

SUBSCRIBER_RECORD_QUALITY = """
WITH r AS (
  SELECT User_id, count(*) AS copies FROM subscribers
  GROUP BY User_id, State, Area_Code, Intl_Plan, VMail_Plan, VMail_Message, CustServ_Calls, Churn
),
k AS (SELECT User_id, count(*) AS versions, sum(copies) AS rows FROM r GROUP BY User_id)
SELECT CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(versions) AS BIGINT) AS distinct_rows,
       count(*) AS distinct_keys, CAST(sum(rows) - sum(versions) AS BIGINT) AS repeated_rows,
       count(CASE WHEN versions > 1 THEN 1 END) AS conflicting_keys
FROM k
"""

# Query name to its SQL.
RESULT_SQL = {
    "preprocess_subscribers": PREPROCESS_SUBSCRIBERS,
    "usage_pivot": USAGE_PIVOT,
    "usage_by_type": USAGE_BY_TYPE,
    "state_value_counts": STATE_VALUE_COUNTS,
    "call_type_counts": CALL_TYPE_COUNTS,
    "churn_label_counts": CHURN_LABEL_COUNTS,
    "distinct_states": DISTINCT_STATES,
    "active_subscriber_count": ACTIVE_SUBSCRIBER_COUNT,
    "duration_histogram_by_type": DURATION_HISTOGRAM_BY_TYPE,
    "duration_density_by_type": DURATION_DENSITY_BY_TYPE,
    "state_churn_counts": STATE_CHURN_COUNTS,
    "preview_subscribers": PREVIEW_SUBSCRIBERS,
    "feature_vectors": FEATURE_VECTORS,
    "build_feature_table": FEATURE_TABLE,
    "churn_rate_by_service_calls": CHURN_RATE_BY_SERVICE_CALLS,
    "churn_rate_by_plan": CHURN_RATE_BY_PLAN,
    "usage_by_churn": USAGE_BY_CHURN,
    "feature_summary": FEATURE_SUMMARY,
    "score_all_subscribers": SCORE_ALL_SUBSCRIBERS,
    "threshold_predictions": THRESHOLD_PREDICTIONS,
    "batch_score_active": BATCH_SCORE_ACTIVE,
    "confusion_matrix": CONFUSION_MATRIX,
    "classification_metrics": CLASSIFICATION_METRICS,
    "classification_report": CLASSIFICATION_REPORT,
    "threshold_table": THRESHOLD_TABLE,
    "roc_curve": ROC_CURVE,
    "roc_auc": ROC_AUC,
    "pr_curve": PR_CURVE,
    "average_precision": AVERAGE_PRECISION,
    "log_loss": LOG_LOSS,
    "hard_label_ranking_metrics": HARD_LABEL_RANKING_METRICS,
    "release_quality_gate": RELEASE_QUALITY_GATE,
    "metrics_by_state": METRICS_BY_STATE,
    "risk_by_state": RISK_BY_STATE,
    "top_risk_subscribers": TOP_RISK_SUBSCRIBERS,
    "latest_successful_run": LATEST_SUCCESSFUL_RUN,
    "shap_base_value": SHAP_BASE_VALUE,
    "learning_curve": LEARNING_CURVE,
    "compare_model_versions": COMPARE_MODEL_VERSIONS,
    "call_record_quality": CALL_RECORD_QUALITY,
    "subscriber_record_quality": SUBSCRIBER_RECORD_QUALITY,
    "parse_score_requests": PARSE_SCORE_REQUESTS,
    "request_reject_counts": REQUEST_REJECT_COUNTS,
    "stream_score_requests": STREAM_SCORE_REQUESTS,
    "stream_live_distributions": STREAM_LIVE_DISTRIBUTIONS,
}
