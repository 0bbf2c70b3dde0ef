"""Fetch a record for every row of a requests table, with timeouts, retries and dead-letter handling.

``fetching.fetch`` is the operator, and its fetcher determines the source of the responses:
``service.ServiceFetcher`` calls a live service from the executors (``service.HttpFetcher`` does so via a URL template),
and ``recorded.replay_recorded`` replays previously recorded responses.
"""
