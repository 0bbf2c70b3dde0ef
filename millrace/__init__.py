"""Millrace ingests, cleans and publishes messy batch and streaming data on Apache Spark.

The layers, from the bottom up:

* ``functions``: column expressions that parse dirty text, numbers, dates, JSON and CSV.
* ``operators``: DataFrame transformations such as exact quantiles, validation, lookups and significance tests.
* ``sources``: readers, verified writers and snapshot directories.
* ``collection`` and ``ml``: keyed fetching with retries, and model training and scoring.
* ``plans`` and ``streaming``: the batch and streaming jobs built from those components.
"""

__version__ = "0.1.0"
