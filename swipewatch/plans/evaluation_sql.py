"""DuckDB reference queries for ``evaluation``."""

from swipewatch.model.scoring_sql import scored, build_tree_traversal_cte
from swipewatch.operators.features_sql import LABELLED_FEATURES, TEST_FEATURES
from swipewatch.operators.metrics_sql import CONFUSION_COUNTS, PRECISION_AND_RECALL

_DECISIONS = "(SELECT *, (fraud_probability >= 0.3)::INTEGER AS said FROM evaluation_scores WHERE is_fraud IN (0, 1))"

CONFUSION_MATRIX = f"""
SELECT data_split, truth AS is_fraud, fraud_prediction,
       count(*) FILTER (d.is_fraud = truth AND said = fraud_prediction) AS transactions,
       100 * transactions / nullif(count(*) FILTER (d.is_fraud = truth), 0) AS percent_of_class
FROM {_DECISIONS} d, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(truth, fraud_prediction)
GROUP BY 1, 2, 3
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT data_split, truth::VARCHAR AS report_line,
           coalesce(avg((said = is_fraud)::INTEGER) FILTER (said = truth), 0) AS precision_score,
           coalesce(avg((said = is_fraud)::INTEGER) FILTER (is_fraud = truth), 0) AS recall_score,
           if(precision_score > 0, 2 / (1 / precision_score + 1 / recall_score), 0) AS f1_score,
           count(*) FILTER (is_fraud = truth) AS support
    FROM (SELECT *, unnest([0, 1]) AS truth FROM {_DECISIONS}) GROUP BY 1, 2
)
FROM classes
UNION ALL
SELECT data_split, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT data_split, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT data_split, 'accuracy', avg((said = is_fraud)::INTEGER) AS accuracy, accuracy, accuracy, count(*)
FROM {_DECISIONS} GROUP BY 1
"""

_RANKED = f"""(
SELECT *, count(*) OVER as_high AS flagged, sum(is_fraud) OVER as_high::BIGINT AS true_positives,
       sum(is_fraud) OVER (PARTITION BY data_split) AS all_frauds,
       rank() OVER (PARTITION BY data_split ORDER BY fraud_probability)
           + (count(*) OVER (PARTITION BY data_split, fraud_probability) - 1) / 2 AS mean_rank
FROM {_DECISIONS}
WINDOW as_high AS (PARTITION BY data_split ORDER BY fraud_probability DESC)
)"""
_CURVE_POINT_COLUMNS = """fraud_probability AS threshold, flagged, true_positives, true_positives / flagged AS precision_score,
            if(all_frauds = 0, 1, true_positives / all_frauds) AS recall_score"""

PRECISION_RECALL_CURVE = (
    f"SELECT DISTINCT data_split, {_CURVE_POINT_COLUMNS} FROM {_RANKED}"
)

THRESHOLD_FOR_TARGET_RECALL = f"""
SELECT data_split, target_percent, {_CURVE_POINT_COLUMNS}
FROM (SELECT *, unnest([80, 90, 92, 95, 99]) AS target_percent FROM {_RANKED})
WHERE all_frauds > 0 AND 100 * true_positives >= target_percent * all_frauds
QUALIFY row_number() OVER (PARTITION BY data_split, target_percent ORDER BY fraud_probability DESC) = 1
"""

RANKING_QUALITY = f"""
SELECT data_split, count(*) AS transactions, sum(is_fraud)::BIGINT AS frauds,
       avg(true_positives / flagged) FILTER (is_fraud = 1) AS average_precision,
       (sum(mean_rank * is_fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * (transactions - frauds), 0) AS roc_auc,
       avg(-ln(greatest(if(is_fraud = 1, fraud_probability, 1 - fraud_probability), 1e-15))) AS log_loss
FROM {_RANKED} GROUP BY 1
"""

SCORE_CALIBRATION = f"""
SELECT data_split, least(floor(10 * fraud_probability), 9)::INTEGER AS band, count(*) AS transactions,
       sum(is_fraud)::BIGINT AS frauds, avg(fraud_probability) AS mean_probability, frauds / transactions AS fraud_share
FROM {_DECISIONS} GROUP BY 1, 2
"""

EVALUATE_SAVED_MODEL = f"""
SELECT data_split, {CONFUSION_COUNTS},
       tp / greatest(tp + fp, 1) AS fraud_precision, tp / greatest(tp + fn, 1) AS fraud_recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS fraud_f1, (tp + tn) / greatest(tn + fp + fn + tp, 1) AS accuracy
FROM (VALUES ('train'), ('test')) splits(data_split) LEFT JOIN ({scored(LABELLED_FEATURES)}) USING (data_split)
GROUP BY 1
"""

ERRORS_BY_SEGMENT = f"""
SELECT feature, segment, {CONFUSION_COUNTS}, {PRECISION_AND_RECALL}
FROM ({scored(TEST_FEATURES)}) UNPIVOT INCLUDE NULLS (segment FOR feature IN (gender, category, state, job))
WHERE is_fraud IN (0, 1)
GROUP BY 1, 2
"""

QUALITY_BY_MONTH = f"""
SELECT data_split, strftime(trans_date_trans_time, '%Y%m')::INTEGER AS month_key, {CONFUSION_COUNTS}, {PRECISION_AND_RECALL}
FROM ({scored(LABELLED_FEATURES)})
GROUP BY 1, 2
"""

BOOSTING_LOSS_BY_ROUND = f"""
{build_tree_traversal_cte(LABELLED_FEATURES, "live")}
SELECT data_split, tree_no, avg(-ln(greatest(if(is_fraud = 1, p, 1 - p), 1e-15))) AS log_loss,
       count(*) FILTER (p >= 0.3) AS flagged, count(*) FILTER (p >= 0.3 AND is_fraud = 1) AS true_positives
FROM (
    SELECT row_no, tree_no, 1 / (1 + exp(-sum(node_value) OVER (PARTITION BY row_no ORDER BY tree_no))) AS p
    FROM walk WHERE is_leaf
) JOIN numbered USING (row_no)
GROUP BY 1, 2
"""
