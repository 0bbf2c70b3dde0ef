import pytest

from millrace.errors import RefusedError
from millrace.retries import Backoff, run_with_retries


def make_failing_job(*errors):
    remaining = list(errors)

    def job():
        if remaining:
            raise remaining.pop(0)
        return "done"

    return job


def test_backoff_doubles_until_job_succeeds():
    delays = []
    assert (
        run_with_retries(
            make_failing_job(OSError(), OSError()), Backoff(3, 2000), delays.append
        )
        == "done"
    )
    assert delays == [2, 4]


def test_last_error_is_raised_without_further_delay():
    delays = []
    with pytest.raises(KeyError):
        run_with_retries(
            make_failing_job(OSError(), OSError(), KeyError()), sleep=delays.append
        )
    assert delays == [0.05, 0.1]


def test_refused_error_is_not_retried():
    with pytest.raises(RefusedError):
        run_with_retries(
            make_failing_job(RefusedError({"rule": 1}, 1)), sleep=pytest.fail
        )


def test_backoff_requires_at_least_one_attempt():
    with pytest.raises(ValueError):
        Backoff(tries=0)
