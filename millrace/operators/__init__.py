"""Dataset-agnostic DataFrame transformations.

All operators measure size before broadcasting a table or processing a group in a single task (see
``millrace.workspace``). Above the size limit, each falls back to a distributed plan that gives the same result.
"""
