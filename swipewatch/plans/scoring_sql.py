"""DuckDB SQL equivalents of the ``scoring`` plans."""

from swipewatch.model.scoring_sql import scored, build_tree_traversal_cte
from swipewatch.operators.features_sql import TEST_FEATURES
from swipewatch.schemas import FEATURES

BATCH_SCORE_TRANSACTIONS = f"SELECT idx, trans_num, fraud_probability, fraud_prediction FROM ({scored(TEST_FEATURES)})"

EXPLAIN_ALERTS = f"""
{build_tree_traversal_cte(TEST_FEATURES, "live")}
SELECT idx, feature, fraud_probability, coalesce(sum(credit), 0) AS contribution
FROM (SELECT *, unnest({list(FEATURES)}) AS feature FROM scores WHERE fraud_prediction = 1) alert
LEFT JOIN walk ON walk.row_no = alert.row_no AND by_feature = feature
GROUP BY 1, 2, 3
"""

FEATURE_IMPORTANCE = f"""
{build_tree_traversal_cte(TEST_FEATURES, "live")}
SELECT feature, avg(abs(contribution)) AS mean_size,
       avg(contribution) FILTER (is_fraud = 1) AS mean_on_frauds,
       avg(contribution) FILTER (is_fraud = 0) AS mean_on_others
FROM (
    SELECT idx, is_fraud, feature, coalesce(sum(credit), 0) AS contribution
    FROM (SELECT *, unnest({list(FEATURES)}) AS feature FROM numbered) payment
    LEFT JOIN walk ON walk.row_no = payment.row_no AND by_feature = feature
    GROUP BY 1, 2, 3
)
GROUP BY 1
"""

COMPARE_SAVED_MODELS = f"""
SELECT live.is_fraud, live.fraud_prediction AS live_prediction, candidate.fraud_prediction AS candidate_prediction,
       count(*) AS transactions, coalesce(sum(live.amt) FILTER (isfinite(live.amt)), 0) AS amount_sum,
       avg(live.fraud_probability) AS live_mean, avg(candidate.fraud_probability) AS candidate_mean
FROM ({scored(TEST_FEATURES)}) live JOIN ({scored(TEST_FEATURES, "candidate")}) candidate USING (idx)
WHERE live.is_fraud IN (0, 1)
GROUP BY 1, 2, 3
"""
