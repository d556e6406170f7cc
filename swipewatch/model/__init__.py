"""Fraud models: input features, persistence and executor-side scoring."""
