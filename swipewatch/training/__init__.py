"""Distributed training and hyperparameter tuning for gradient-boosted trees.

Spark ML's ``GBTClassifier`` does not support L1 regularization, L2 regularization or missing values, and the fraud
model needs all three. Boosting is therefore implemented as Spark aggregations that return one split per node.
"""
