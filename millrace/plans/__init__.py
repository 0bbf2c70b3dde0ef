"""The batch jobs, one package per kind of data.

Each package has its logic as functions of DataFrames, a ``queries`` module whose functions take a session and a data
folder (see ``millrace.sources.tables``), and, where SQL can state those results, an ``sql`` module that does so for
DuckDB. The tests compare the two.
"""
