"""Ingestion of order lines from uploaded CSV files, each with its own header."""
