"""DuckDB SQL select lists shared by the evaluation queries."""

CONFUSION_COUNTS = """
count(*) FILTER (is_fraud = 0 AND fraud_probability < 0.3) AS tn,
count(*) FILTER (is_fraud = 0 AND fraud_probability >= 0.3) AS fp,
count(*) FILTER (is_fraud = 1 AND fraud_probability < 0.3) AS fn,
count(*) FILTER (is_fraud = 1 AND fraud_probability >= 0.3) AS tp
"""

PRECISION_AND_RECALL = "tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score"
