"""Reproducible data splits, feature preprocessing, tree models and evaluation metrics, built on MLlib."""
