"""Retries with exponential backoff, shared by per-key fetches and full job runs."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from millrace.errors import RefusedError

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backoff:
    """Retry policy with a maximum number of attempts and an initial delay that doubles after each retry."""

    tries: int = 3
    first_wait_ms: int = 50

    def __post_init__(self) -> None:
        if self.tries < 1:
            raise ValueError("tries must be at least 1")

    @property
    def waits_ms(self) -> list[int]:
        """The delay before each retry, in milliseconds."""
        return [
            self.first_wait_ms << retry_index for retry_index in range(self.tries - 1)
        ]


def run_with_retries[Result](
    job: Callable[[], Result],
    backoff: Backoff = Backoff(),
    sleep: Callable[[float], None] = time.sleep,
) -> Result:
    """Run ``job`` until it succeeds or attempts run out. ``RefusedError`` indicates bad data, so it is not retried."""
    for delay_ms in backoff.waits_ms:
        try:
            return job()
        except RefusedError:
            raise
        except Exception as error:
            _log.warning("run failed, next try in %d ms: %s", delay_ms, error)
            sleep(delay_ms / 1000)
    return job()
