"""Structured Streaming jobs.

Each job is a class bound to one output directory, with ``start`` to run it and methods to read its results.
A stopped job resumes from the checkpoint in that directory, and batch replays are idempotent. Late data is always
accepted, so no watermarks are used.
"""
