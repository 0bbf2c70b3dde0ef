"""Subscriber churn: loading and type casting, significance tests, baselines and a random forest model."""
